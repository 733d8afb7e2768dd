"""MinHash fingerprints of documents, and near duplicates found by bands of them.

A document is its set of five-word shingles (fewer words: the whole sequence), each
hashed to 32 bits. ``PERMUTATIONS`` universal hash functions a * x + b reorder the
shingles, and the least value under each one is kept. Two documents agree in a value as often as
their sets overlap. A published fingerprint holds the low byte of each value.

``near_duplicates`` joins documents on bands of ``ROWS`` values. A pair with
Jaccard similarity 0.75 shares a band in 99.8% of cases. Each pair found is then
checked by the exact similarity of the two sets.

Null texts count as empty. Texts without words have one fingerprint of their own,
unlike any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rxwatch.llm.components import components
from rxwatch.llm.ngram_join import true_links
from rxwatch.session import work_path

WORDS = 5
BANDS, ROWS = 24, 5
PERMUTATIONS = BANDS * ROWS
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Shingles permuted at a time: the table of their values stays in the processor's cache.
BLOCK = 256
RANDOM = np.random.default_rng(20170101)
FACTORS = RANDOM.integers(0, 1 << 63, (PERMUTATIONS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = RANDOM.integers(0, 1 << 63, (PERMUTATIONS, 1), np.uint64)
NOTHING = np.full(PERMUTATIONS, np.iinfo(np.uint64).max)


def shingle_hashes(text: str) -> np.ndarray:
    """32-bit hashes of a text's shingles in order, A-Z in lower case."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(31))) * MIX + hashes[k : k + len(out)]
    return ((out ^ (out >> np.uint64(29))) * MIX) >> np.uint64(32)


def least_values(shingles: np.ndarray) -> np.ndarray:
    """The least value of the shingles under each hash function, before it is cut to its upper 32 bits."""
    least = NOTHING.copy()
    for k in range(0, len(shingles), BLOCK):
        values = FACTORS * shingles[k : k + BLOCK]
        values += OFFSETS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def signature(shingles: np.ndarray) -> np.ndarray:
    return (least_values(shingles) >> np.uint64(32)).astype(np.uint32)


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity of two fingerprints: one byte in 256 agrees by chance."""
    agree = float(np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)))
    return max(0.0, (agree - 1 / 256) / (1 - 1 / 256))


def fingerprint(least: np.ndarray) -> bytes:
    return (least >> np.uint64(32)).astype(np.uint8).tobytes()


def with_following_start(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many characters from the start of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def compared(text: str, following: str) -> tuple:
    """A text's length, edited text and both fingerprints, and how alike it is to the edited and the following text."""
    edited = with_following_start(text, following)
    own, other = shingle_hashes(text), shingle_hashes(edited)
    n = min(len(own), len(other))
    differ = np.flatnonzero(own[:n] != other[:n])
    same = int(differ[0]) if len(differ) else n
    shared = least_values(own[:same])
    mine, theirs = (fingerprint(np.minimum(shared, least_values(x[same:]))) for x in (own, other))
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return len(text), digest, mine.hex(), theirs.hex(), likeness(mine, theirs), mine


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text of ``docs`` (doc_id, text) and of the text edited with the start of the next one.

    Rows follow each other by id, then by a hash of the text; rows without an id come first, and the first
    row follows the last one. Texts are sorted into ranges of ids once. The rows at both ends of a range
    are kept with their texts, and the last row of one range is compared with the first of the next.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    order = ["doc_id", "content"]
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("content"))
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
                        ("part", pa.int32()), ("first", pa.bool_()), ("text", pa.string())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, waiting = TaskContext.get().partitionId(), None, None
        end = lambda row, first: (row[0], *[None] * 6, part, first, row[1])
        for batch in batches:
            out = []
            for row in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if before is None:
                    out.append(end(row, True))
                else:
                    made = compared(before[1], row[1])
                    if waiting:
                        out.append((*waiting[0], likeness(waiting[1], made[-1]), None, None, None))
                    waiting = (before[0], *made[:-1]), made[-1]
                before = row
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)
        if before is not None:
            out = [end(before, False)]
            if waiting:
                mine = fingerprint(least_values(shingle_hashes(before[1])))
                out.append((*waiting[0], likeness(waiting[1], mine), None, None, None))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)

    path = work_path(spark, "fingerprints")
    ranges.mapInArrow(compare, f"{COMPARED}, part int, first boolean, text string").write.parquet(path)
    done = spark.read.parquet(path)

    ends = done.filter("part IS NOT NULL")
    parts = ends.filter("first").select("part")
    ring = parts.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())).alias("next"))
    last = ends.filter("NOT first").select("part", "doc_id", "text")
    first = ends.filter("first").select(F.col("part").alias("next"), F.col("text").alias("following"))

    def compare_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, own, following in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "following")), strict=True):
                made = compared(own, following)
                out.append((doc_id, *made[:-1], likeness(made[-1], fingerprint(least_values(shingle_hashes(following))))))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=False)) for r in out], pa.schema(list(schema)[:7]))

    pairs = last.join(ring, "part").join(first, "next").select("doc_id", "text", "following")
    return done.filter("part IS NULL").select(*schema.names[:7]).unionByName(pairs.mapInArrow(compare_ends, COMPARED))


def band_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, bands): a hash of each band of a document's signature; no bands for texts without words."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = []
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py() or "")
                rows = signature(shingles).reshape(BANDS, ROWS) if len(shingles) else ()
                bands.append([xxh64_intdigest(r.tobytes(), k) - (1 << 63) for k, r in enumerate(rows)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "doc_id long, bands array<long>")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, component_id) for each id of ``docs``: the smallest id among its near duplicates, itself included.

    Equal texts count as one. Documents of a band are first compared with its smallest id only. Where these links leave a band in
    several components, its documents are compared across components, so that no verified pair is lost
    and a large group of copies costs one comparison for each document.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    named = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text", F.md5(F.coalesce("text", F.lit(""))).alias("content"))
    copies = written(named.drop("text"), "text-hashes")
    firsts = copies.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    known = written(named.join(firsts, ["doc_id", "content"], "left_semi").select("doc_id", "text"), "first-texts")
    bands = written(band_keys(known), "signature-bands").select("doc_id", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).filter("head < last")
    members = written(bands.join(heads.select("band", "head"), "band"), "band-members")
    near = members.filter("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = written(true_links(written(near, "band-pairs"), known), "band-links")

    joined = components(links)
    placed = members.join(joined, members["doc_id"] == joined["id"], "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_bands = written(placed.join(apart, "band", "left_semi"), "open-bands")
    x, y = open_bands.alias("x"), open_bands.alias("y")
    across = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                    & (F.col("x.component") != F.col("y.component"))).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    more = true_links(written(across.distinct(), "open-pairs"), known)
    found = components(links.unionByName(more))
    first = firsts.select("content", F.col("doc_id").alias("first")).join(found, F.col("first") == F.col("id"), "left")
    return copies.join(first, "content").groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component_id"))
