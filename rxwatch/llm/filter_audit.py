"""Audit of how text filters overlap and what their order changes.

Each document gets one bit per filter it fails. Which documents repeat an earlier
one is an existential self-join: a document fails if some row has the same hash,
the same text and a smaller id. Only texts whose hash occurs under several ids
take part, and each of these is represented by its smallest id, so a text with
very many copies meets one row. The ids found there are united with the other
failures, documents are counted per combination of bits, and every order of the
filters is answered from those few counts.

Null texts count as empty, a null group as the empty one. Rows without an id are
never repeats and have no labels; rows that repeat an id are judged one by one.
An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxwatch.llm.words import words_of
from rxwatch.session import work_path

FEWEST_WORDS = 100
LEAST_DISTINCT = 80
MOST_CAPITALS = 10
SYMBOLS = "[#$%&*|]"
#: Filters by letter; a document's failures are the sum of their bits.
FILTERS = "ABCDE"
BITS = {name: 1 << k for k, name in enumerate(FILTERS)}
REPEAT = BITS["E"]
#: A list of hashes up to this length is sent to all tasks; a longer one is joined by a shuffle.
MOST_SENT = 1_000_000


def text_failures(text: Column) -> Column:
    """Bits of the filters that judge a text alone: short, repetitive, in capitals, with symbols."""
    def bits(words: Column) -> Column:
        n = F.size(words).cast("long")
        failed = {
            "A": n < FEWEST_WORDS,
            "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * n,
            "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MOST_CAPITALS * F.length(text),
            "D": text.rlike(SYMBOLS),
        }
        return sum((F.when(condition, BITS[name]).otherwise(0) for name, condition in failed.items()), F.lit(0))

    return F.transform(F.array(words_of(text)), bits)[0]


def failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, content, failed, n): failed filters of ``n`` equal rows of ``docs`` (doc_id, lang, text)."""
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                       F.xxhash64(text).alias("content"))
    judged = written(rows.select("doc_id", "part", "content", text_failures(F.col("text")).alias("failed")), "failed-filters")

    ids = judged.groupBy("content").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    several = written(ids.filter("low < high").select("content"), "repeated-hashes")
    copies = rows.join(F.broadcast(several) if several.count() <= MOST_SENT else several, "content", "left_semi")
    firsts = written(copies.groupBy("content", "text").agg(F.min("doc_id").alias("first")), "first-copies")
    repeats = copies.alias("d").join(
        firsts.alias("s"), (F.col("d.content") == F.col("s.content")) & (F.col("d.text") == F.col("s.text"))
        & (F.col("s.first") < F.col("d.doc_id")), "left_semi")
    found = judged.withColumn("n", F.lit(1)).unionByName(
        repeats.select("doc_id", "part", "content", F.lit(REPEAT).alias("failed"), F.lit(0).alias("n")))
    return found.groupBy("doc_id", "part", "content").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))


def combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and combination of failed filters, with those labelled good and toxic among them."""
    marks = labels.groupBy("doc_id").agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in ("quality", "toxic")))
    marked = failures(docs).join(marks, "doc_id", "left")
    return marked.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *(F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("quality", "toxic")))


def steps() -> list[tuple[str, int, str, int, int, int]]:
    """(order, step, filter, its bit, bits of the filters before it, orders with the same filters before it)."""
    out = []
    for order in map("".join, permutations(FILTERS)):
        for k, name in enumerate(order):
            before = sum(BITS[x] for x in order[:k])
            out.append((order, k + 1, name, BITS[name], before, factorial(k) * factorial(len(FILTERS) - 1 - k)))
    return out


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed and lost there, and what other orders would do.

    ``shapley`` is the number of documents that the step's filter removes, summed over all orders.
    """
    spark = docs.sparkSession
    situations = sorted({(bit, before, orders) for _, _, _, bit, before, orders in steps()})
    listed = F.array(*(F.struct(F.lit(bit).alias("bit"), F.lit(before).alias("before"), F.lit(orders).alias("orders"))
                       for bit, before, orders in situations))
    each = combinations(docs, labels).select("*", F.inline(listed))
    failed, bit, before = F.col("failed"), F.col("bit"), F.col("before")
    fails, gone = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(before) != 0
    total = lambda condition, value="n": F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("long")
    counts = each.groupBy("part", "bit", "before", "orders").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(failed == bit).alias("unique_fails"), total(fails & ~gone, "quality").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"))
    shares = counts.groupBy("part", "bit").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    named = spark.createDataFrame([s[:5] for s in steps()], "filter_order string, step int, filter string, bit int, before int")
    return counts.join(shares, ["part", "bit"]).join(F.broadcast(named), ["bit", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley", "filter")
