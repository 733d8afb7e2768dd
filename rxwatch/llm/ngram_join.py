"""Near-duplicate documents by an exact Jaccard join of word n-grams with adaptive multi-match prefixes.

A document is its set of distinct five-word shingles (lower-case A-Z), kept as
64-bit hashes. All shingles are ordered from rare to frequent; two sets that are
similar enough share at least k tokens among the first ``n - least overlap + k``
of each. Every document picks its own k: where its prefix holds frequent
shingles, a longer prefix that must match more often costs fewer comparisons.

Links are found without writing out all pairs of a group of copies:

1. Documents with equal sets become one (the smallest id).
2. In every shingle's list, each document is compared with one only: the one with
   the largest share of frequent shingles, which is the least edited of many near copies.
3. Lists whose documents those links have not joined yet are compared pair by
   pair, but only across components, and only pairs that share enough prefix
   tokens and whose parity sketches allow the similarity.

Sketches and prefixes only rule out pairs that cannot be similar; every link
rests on the exact overlap of the two sets, so components are exact.

Texts with fewer than five words are one shingle; null and wordless texts have
none and are linked with nothing. Rows without an id get no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rxwatch.llm.components import components
from rxwatch.llm.row_keys import keyed_rows
from rxwatch.session import work_path

WORDS = 5
#: Links need overlap / union >= SHARE / WHOLE.
SHARE, WHOLE = 3, 4
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Counters of the frequency sketch, which has this size for any corpus.
COUNTERS = 1 << 18
CHUNK = 1 << 12
SKETCH_LONGS = 8
#: Sets from this size on have a second, wider sketch.
WIDE_FROM, WIDE_LONGS = 256, 64
#: A list of ids up to this length is sent to all tasks; a longer one is joined by a shuffle.
MOST_SENT = 1_000_000
MOST_MATCHES = 4
#: Cost of checking a candidate, in list entries read.
CHECK_COST = 8.0
PROFILE = "doc_id long, set_id long, n int, central int, matches int, sketch array<long>, wide array<long>, prefix array<long>"


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ (out >> np.uint64(31))) * MIX + hashes[k : k + len(out)]
    return np.unique((out ^ (out >> np.uint64(29))) * MIX)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all documents' shingles in ``COUNTERS`` cells, a fixed-size estimate of their frequency."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            cells = [shingles(t.as_py()) & np.uint64(COUNTERS - 1) for t in batch.column(0)]
            if cells:
                total += np.bincount(np.concatenate(cells).astype(np.int64), minlength=COUNTERS)
        if total.any():
            parts = total.astype(np.uint32 if total.max() < 1 << 32 else np.int64).astype(np.int64).reshape(-1, CHUNK)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts.tolist())],
                                             names=["chunk", "counts"])

    per_task = docs.select("text").mapInArrow(count, "chunk int, counts array<long>")
    cells = per_task.select("chunk", F.posexplode("counts")).groupBy("chunk", "pos").agg(F.sum("col").alias("n"))
    rows = cells.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("pos", "n")))["n"].alias("counts")).collect()
    out = np.zeros((COUNTERS // CHUNK, CHUNK), np.int64)
    for r in rows:
        out[r["chunk"]] = r["counts"]
    return out.reshape(-1)


def parity_sketch(found: np.ndarray, longs: int) -> np.ndarray:
    """One bit per cell: whether an odd number of members falls into it."""
    cells = (found >> np.uint64(32)) % np.uint64(64 * longs)
    parity = np.bincount(cells.astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def profiles(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per document: set hash, size, frequent shingles in a thousand, matches its prefix asks for, parity sketches and prefix."""
    usual = float(np.median(counts))
    frequency = np.maximum(1, counts - usual - 4 * usual**0.5).astype(np.float64)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                n = len(found)
                if not n:
                    rows.append((None, 0, 0, 0, [], [], []))
                    continue
                often = frequency[(found & np.uint64(COUNTERS - 1)).astype(np.int64)]
                order = np.lexsort((found, often))
                first = n - -(-SHARE * n // WHOLE) + 1
                reads = np.cumsum(often[order])
                steps = np.arange(min(MOST_MATCHES, n - first + 1))
                lists = reads[first - 1 + steps]
                extra = lists - (first + steps)  # other documents in those lists
                matches = int(np.argmin(first + steps + extra * (1 + CHECK_COST / (steps + 1)))) + 1
                rows.append((np.uint64(xxh64_intdigest(found.tobytes())).astype(np.int64), n, int(1000 * np.mean(often > 1)), matches,
                             parity_sketch(found, SKETCH_LONGS), parity_sketch(found, WIDE_LONGS) if n >= WIDE_FROM else [],
                             found[order[: first + matches - 1]].view(np.int64)))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=["doc_id", "set_id", "n", "central", "matches", "sketch", "wide", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(profile, PROFILE)


def sizes_fit(n_a: Column, n_b: Column) -> Column:
    return WHOLE * F.least(n_a, n_b) >= SHARE * F.greatest(n_a, n_b)


def few_enough(differing: Column, n_a: Column, n_b: Column) -> Column:
    """Whether sets of these sizes can be similar when they differ in at least ``differing`` members."""
    return (WHOLE + SHARE) * differing <= (WHOLE - SHARE) * (n_a + n_b)


def differing_cells(a: Column, b: Column) -> Column:
    """Cells in which two parity sketches differ; one of twice the width is folded first."""
    xor = lambda x, y: x.bitwiseXOR(y)
    half = lambda s: (F.size(s) / 2).cast("int")
    folded = lambda s: F.zip_with(F.slice(s, F.lit(1), half(s)), F.slice(s, half(s) + 1, half(s)), xor)
    narrow = lambda s, other: F.when(F.size(s) > F.size(other), folded(s)).otherwise(s)
    return F.aggregate(F.zip_with(narrow(a, b), narrow(b, a), xor), F.lit(0), lambda total, x: total + F.bit_count(x))


def can_be_similar(a: str, b: str) -> Column:
    """Whether sizes and sketches of two sets allow the similarity: parities differ in no more cells than members."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    allowed = lambda differing: few_enough(differing, n_a, n_b)
    narrow = sum(F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(SKETCH_LONGS))
    # Null where either set has no wide sketch, and nulls are not added up.
    wide = F.aggregate(F.zip_with(f"{a}.wide", f"{b}.wide", lambda x, y: F.coalesce(F.bit_count(x.bitwiseXOR(y)), F.lit(0))),
                       F.lit(0), lambda acc, x: acc + x)
    return sizes_fit(n_a, n_b) & allowed(narrow) & allowed(wide)


def rows_with(df: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``ids``."""
    return df.join(F.broadcast(ids) if ids.count() <= MOST_SENT else ids, column, "left_semi")


def true_links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough, by their exact overlap.

    Sketches of one to two cells per member go first: they tell texts of any length
    apart and are a small part of the sets, which only travel for pairs still open.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py()) for t in batch.column("text")]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            cells = pa.array([parity_sketch(s, 1 << max(0, len(s) - 1 >> 5).bit_length()) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(ends), pa.int32()), cells,
                                              pa.ListArray.from_arrays(ends, flat)], names=["id", "n", "cells", "members"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = rows_with(docs.select(F.col("doc_id").cast("long"), "text"), wanted)
    sets = written(texts.mapInArrow(members, "id long, n int, cells array<long>, members array<long>"), "shingle-sets")
    x, y = (sets.select(F.col("id").alias(side), F.struct("n", "cells").alias(f"of_{side}")) for side in "ab")
    still = pairs.join(x, "a").join(y, "b").filter(
        few_enough(differing_cells(F.col("of_a.cells"), F.col("of_b.cells")), F.col("of_a.n"), F.col("of_b.n"))).select("a", "b")
    both = (still.join(sets.select(F.col("id").alias("a"), F.col("members").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("members").alias("of_b")), "b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.withColumn("shared", shared).filter(
        WHOLE * F.col("shared") >= SHARE * (F.size("of_a") + F.size("of_b") - F.col("shared"))).select("a", "b")


def written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the smallest id reachable by links."""
    own = written(profiles(docs, shingle_counts(docs)), "shingle-profiles")
    firsts = written(own.filter("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "first-of-set")
    sets = rows_with(own, firsts.select("doc_id"))
    about = sets.select("doc_id", "n", "matches", "sketch", "wide").dropDuplicates(["doc_id"])

    # Lists of two documents or more, each with its first document.
    lists = sets.select("doc_id", "n", "central", F.explode("prefix").alias("token"))
    central_first = Window.partitionBy("token").orderBy(F.desc("central"), "n", "doc_id")
    entries = lists.select(
        "token", "doc_id", "n", F.first(F.struct("doc_id", "n")).over(central_first.rowsBetween(Window.unboundedPreceding, 0)).alias("head"),
        F.lag("doc_id").over(central_first).alias("before"))
    followers = written(entries.filter("before IS NOT NULL AND doc_id != head.doc_id").select(
        "token", "doc_id", F.col("head.doc_id").alias("head"), sizes_fit(F.col("n"), F.col("head.n")).alias("fits")), "shingle-lists")
    with_sets = lambda pairs: (pairs.join(about.alias("x"), F.col("a") == F.col("x.doc_id"))
                               .join(about.alias("y"), F.col("b") == F.col("y.doc_id")))
    starts = with_sets(followers.filter("fits").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = written(true_links(written(starts.filter(can_be_similar("x", "y")).select("a", "b"), "first-pairs"), docs), "first-links")

    # What these links leave apart within a list; pairs with its first document are settled.
    joined = components(links)
    member = followers.join(joined, followers["doc_id"] == joined["id"], "left").select(
        "token", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    apart = member.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_lists = written(member.join(apart, "token", "left_semi").join(about, "doc_id"), "open-lists")
    x, y = open_lists.alias("x"), open_lists.alias("y")
    met = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                 & (F.col("x.component") != F.col("y.component")) & can_be_similar("x", "y"))
    pairs = (met.groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
             .agg(F.count(F.lit(1)).alias("met"), F.first(F.least("x.matches", "y.matches")).alias("needed")))
    more = true_links(written(pairs.filter("met >= needed").select("a", "b"), "more-pairs"), docs)

    found = components(links.unionByName(more))
    first = firsts.select("set_id", F.col("doc_id").alias("first"))
    return (own.select("doc_id", "set_id", F.col("n").cast("long").alias("n_shingles")).join(first, "set_id", "left")
            .join(found, F.col("first") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
                    .alias("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each component of ``docs``, with its columns unchanged: that with the smallest id.

    Rows are compared and kept one by one: of rows with one id and near equal texts one stays, and rows
    without an id take part like others, but stay only where no row of their component has an id.
    """
    rows = keyed_rows(docs)
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), "component_id")
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key"))["key"]
    kept = written(groups.join(ids, "key").groupBy("component_id").agg(first.alias("key")).select("key"), "first-of-group")
    return rows_with(rows, kept, "key").select("row.*")
