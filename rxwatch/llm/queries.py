"""Corpus jobs over a folder of tables: each reads its whole tables and returns one row per unit it judges."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxwatch.llm import collocations, decontamination, filter_audit, fingerprints, main_text, ngram_join, packing, quality_rules, repeated_spans, resharding, token_files, url_filter
from rxwatch.session import work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work location and read back, so later steps share one result."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality counts and whether it is kept, with cutoffs certified per language."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measures = written(quality_rules.measured(docs).drop("text"), "quality-measures")
    cutoffs = quality_rules.fit_cutoffs(measures, table(spark, data_dir, "labels"))
    return quality_rules.with_verdicts(measures, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "junk_level")


SHARDS = 8


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents stored by source, whose shards are very uneven, spread over eight shards of near equal bytes."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "text", packing.byte_length(F.col("text")).alias("size"),
        F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(SHARDS)).cast("int").alias("shard"))
    stored = work_path(spark, "shards")
    columns = resharding.write_shards(docs, stored)
    placed = resharding.reshard(spark, stored, work_path(spark, "moved-shards"), SHARDS, columns=columns)
    digest = placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard",
                           "old_shard", "block", "first_slot")
    return resharding.with_slots(digest).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


URL_RULES = [
    url_filter.Rule("com", "/", url_filter.ALLOW),
    url_filter.Rule("example.com", "/en/", url_filter.BLOCK),
    url_filter.Rule("www.example.com", "/en/", url_filter.ALLOW),
    url_filter.Rule("net", "/es/", url_filter.BLOCK),
    url_filter.Rule("net", "/fr/", url_filter.BLOCK),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict, by rule or, where no rule fits, by the trained trees."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.url_verdicts(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document goes in byte-level training sequences of four permitted lengths."""
    return packing.pack(table(spark, data_dir, "documents"), packing.byte_length(F.col("text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.with_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its edit distance."""
    return decontamination.leaked_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest id among its near duplicates."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without strings of 100 bytes that start earlier, and its hash."""
    return repeated_spans.removal_report(table(spark, data_dir, "documents"))


def token_file_digest(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Documents encoded into token files and read back: where each starts, its length and the checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_path(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited text, and how alike it is to that and to the next document."""
    return fingerprints.edit_report(table(spark, data_dir, "documents"))


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes per language at each place in every order."""
    return filter_audit.audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
