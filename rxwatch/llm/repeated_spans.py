"""Removal of long byte strings that repeat anywhere in the corpus, by suffix arrays.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier:
in a document with a smaller id, or earlier in the same one.

Every such string contains an anchor, its least hashed ``GRAM``-byte piece, and
equal strings have equal anchors. So only stretches around anchors that occur
twice can repeat, and these meet by anchor:

1. Equal stretches are one; all but the first are repeats from end to end. Those
   repeated within a batch of documents are settled there, so a passage that very many
   documents share sends one stretch per batch to its anchor.
2. A common piece anchors ever more stretches as the corpus grows. Where they are
   very many, they are divided anew by anchors of ``WIDE_GRAM`` bytes.
3. Different stretches with one anchor go to shards of bounded size. Each shard
   sorts its suffixes by Larsson-Sadakane refinement: ranks of 8 bytes are paired
   to 16, 32, 64 and ``LENGTH`` bytes, and only suffixes still tied are sorted again.
4. An anchor that still has very many stretches fills several shards. Each gives its
   different strings, and those of all shards meet by their bytes.

Null and short texts repeat nothing. Every row is a document of its own: rows that
repeat an id follow each other, and rows without one come before all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxwatch.llm.row_keys import rows_in_order
from rxwatch.session import work_path

LENGTH = 100
GRAM = 20
#: Length of the anchors that divide the stretches of a very common one.
WIDE_GRAM = 60
#: Positions are kept in this many bits while anchors are chosen; longer texts are read piece by piece.
PLACE_BITS = 24
PIECE = 1 << 18
SHARD_BYTES = 1 << 18
#: Stretches of one anchor in a shard.
SHARD_STRETCHES = 2048
BASE = 0x9E3779B97F4A7C15 | 1
UNBASE = pow(BASE, -1, 1 << 64)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass") if text else b"", np.uint8)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


POWERS, UNPOWERS = powers(BASE, PIECE + LENGTH + 1), powers(UNBASE, PIECE + LENGTH + 1)


def stretches(data: np.ndarray, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first start and number of starts for each run of strings with one anchor."""
    found = []
    for low in range(0, len(data) - LENGTH + 1, PIECE):
        part = data[low : low + PIECE + LENGTH - 1]
        n = len(part)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * POWERS[:n], out=sums[1:])
        grams = (sums[gram:] - sums[:-gram]) * UNPOWERS[: n - gram + 1]
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xD6E8FEB86659FD93)
        grams ^= grams >> np.uint64(32)
        least = (grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width * 2 <= LENGTH - gram + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = LENGTH - gram + 1 - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        anchor = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(anchor, prepend=-1))
        runs = np.diff(starts, append=len(anchor))
        content = (sums[starts + runs + LENGTH - 1] - sums[starts]) * UNPOWERS[starts] + runs.astype(np.uint64)
        found.append((grams[anchor[starts]], content, starts + low, runs))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def copies_within(doc_id: np.ndarray, anchor: np.ndarray, content: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which stretches equal an earlier one; all are in ascending order of document and start."""
    order = np.argsort(content, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = (content[order[1:]] != content[order[:-1]]) | (anchor[order[1:]] != anchor[order[:-1]])
    first = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    out = np.zeros(len(order), bool)
    # A repeated row of a document is not a copy of itself.
    out[order] = (doc_id[order] != doc_id[first]) | (start[order] != start[first])
    return out


def freeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches``, each after Arrow has given back what the one before it took: workers live on and would keep it."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each document; neighbours that repeat others of the batch become one row marked ``copied``."""
    for batch in freeing(batches):
        if not batch.num_rows:
            continue
        docs = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        by_id = np.argsort(docs, kind="stable")
        rows = [stretches(as_bytes(batch.column("text")[int(k)].as_py())) for k in by_id]
        row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
        anchor, content, start, run = (np.concatenate(c) for c in zip(*rows, strict=True))
        del rows
        ids = docs[by_id][row]
        copied = copies_within(ids, anchor, content, start)
        joins = copied[1:] & copied[:-1] & (row[1:] == row[:-1])
        heads = np.flatnonzero(np.concatenate([[True], ~joins])[: len(row)])
        if len(heads):
            run = np.add.reduceat(run, heads)
        ids, anchor, content, start, copied = (c[heads] for c in (ids, anchor, content, start, copied))
        # Nothing has to meet a settled copy, so its place serves as its key and spreads the copies evenly.
        anchor = np.where(copied, (ids.astype(np.uint64) * np.uint64(BASE)) ^ start.astype(np.uint64), anchor)
        for k in range(0, len(ids), 100_000):
            cut = slice(k, k + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[cut]), pa.array(anchor[cut].view(np.int64)), pa.array(content[cut].view(np.int64)),
                 pa.array(start[cut].astype(np.int64)), pa.array(run[cut].astype(np.int32)), pa.array(copied[cut])],
                names=["doc_id", "anchor", "content", "start", "run", "copied"])


def string_classes(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of the ``LENGTH`` bytes there (ties by position), and the class of equal strings of each."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(LENGTH + 8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n + LENGTH, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k : k + n + LENGTH]
    order = np.argsort(key, kind="stable")
    fresh = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    rank = np.empty(len(key), np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(key)), 0))
    for depth, step in ((8, 8), (16, 16), (32, 32), (64, LENGTH - 64)):
        # Tied suffixes lie side by side in ``order``; only they are refined.
        tied = ~fresh | np.concatenate([~fresh[1:], [False]])
        at = np.flatnonzero(tied)
        if not len(at):
            break
        own = order[at]
        later = rank[np.minimum(own + step, len(rank) - 1)]
        sort = np.lexsort((own, later, rank[own]))
        own, later = own[sort], later[sort]
        first = rank[own]
        new = np.concatenate([[True], (first[1:] != first[:-1]) | (later[1:] != later[:-1])])
        order[at], fresh[at] = own, new
        rank = rank.copy()
        rank[own] = np.maximum.accumulate(np.where(new, at, 0))
    wanted = np.zeros(len(key), bool)
    wanted[starts] = True
    order = order[wanted[order]]
    return order, rank[order]


class Shard:
    """The stretches of one shard as one text, in the order of their documents."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values(["doc_id", "start"])
        sizes, runs = rows["bytes"].str.len().to_numpy(), rows["run"].to_numpy(np.int64)
        self.text = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
        within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
        starts = np.repeat(np.cumsum(sizes) - sizes, runs) + within
        place = np.full(len(self.text), -1)
        place[starts] = np.arange(len(starts))
        order, classes = string_classes(self.text, starts)
        self.first = np.concatenate([[True], classes[1:] != classes[:-1]]) if len(order) else np.zeros(0, bool)
        self.order, at = order, place[order]
        self.doc_id = np.repeat(rows["doc_id"].to_numpy(np.int64), runs)[at]
        self.start = (np.repeat(rows["start"].to_numpy(np.int64), runs) + within)[at]

    def repeats(self) -> pd.DataFrame:
        return spans(self.doc_id[~self.first], self.start[~self.first])

    def strings(self) -> np.ndarray:
        """Each different string once, sorted; bytes are raised by one because numpy drops zeros at the end."""
        rows = np.lib.stride_tricks.sliding_window_view(self.text, LENGTH)[self.order[self.first]] + np.uint8(1)
        return np.ascontiguousarray(rows).view(f"S{LENGTH}").ravel()


def spans(doc_id: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """Byte ranges covered by strings at ``start``, neighbouring starts in one range."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    cut = np.flatnonzero(np.concatenate([[True], (doc_id[1:] != doc_id[:-1]) | (start[1:] > start[:-1] + 1)])) if len(start) else order
    ends = np.append(cut[1:], len(start)) - 1 if len(start) else order
    return pd.DataFrame({"doc_id": doc_id[cut], "low": start[cut], "high": start[ends] + LENGTH})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, low, high): ranges of bytes covered by strings that start earlier elsewhere; ranges may overlap."""
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    known = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    runs = known.mapInArrow(all_stretches, "doc_id long, anchor long, content long, start long, run int, copied boolean")
    order = ["content", "doc_id", "start"]
    by_anchor, by_content = Window.partitionBy("anchor").orderBy(*order), Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    so_far = by_content.rowsBetween(Window.unboundedPreceding, 0)
    shared = written(
        runs.withColumns({"near": F.coalesce(F.lag("run").over(by_anchor), F.lead("run").over(by_anchor)),
                          "first": F.first(F.struct("doc_id", "start")).over(so_far), "nth": F.when(F.col("copied"), 0).otherwise(F.row_number().over(by_content))})
        .filter("near IS NOT NULL OR copied").select("doc_id", "anchor", "start", "run", "nth",
                                           (F.col("copied") | (F.col("first") != F.struct("doc_id", "start"))).alias("copy")), "shared-stretches")
    copies = shared.filter("copy").select("doc_id", F.col("start").alias("low"), (F.col("start") + F.col("run") + LENGTH - 1).alias("high"))

    several = shared.filter("nth = 1").groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches")).filter("stretches > 1")
    rivals = shared.filter("nth = 1").join(several, "anchor")
    wanted = rivals.groupBy("doc_id").agg(F.collect_list(F.struct(
        "start", "run", "anchor", (F.col("stretches") > SHARD_STRETCHES).alias("common"))).alias("own"))
    open_stretches = written(known.join(wanted, "doc_id").mapInArrow(cut, "doc_id long, start long, run int, anchor long, bytes binary"), "open-stretches")

    total = open_stretches.agg(F.sum(F.col("run") + LENGTH)).first()[0] or 0
    shards = max(1, -(-total // SHARD_BYTES))
    # Each of these has over SHARD_STRETCHES rows, so they are few.
    crowded = open_stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches")).filter(F.col("stretches") > SHARD_STRETCHES)
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id", "start"), F.ceil(F.col("stretches") / SHARD_STRETCHES)), F.lit(-1))
    dealt = open_stretches.join(F.broadcast(crowded), "anchor", "left").withColumn("piece", piece).withColumn(
        "bucket", F.when(F.col("piece") < 0, F.pmod("anchor", F.lit(shards))).otherwise(F.col("anchor"))).drop("stretches")
    within = dealt.groupBy("bucket", "piece").applyInPandas(repeats_within, "doc_id long, low long, high long")
    return copies.unionByName(within).unionByName(across_shards(dealt.filter("piece >= 0")))


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches listed in ``own``, those with a common anchor divided by wide ones."""
    for batch in freeing(batches):
        for k in range(batch.num_rows):
            data = as_bytes(batch.column("text")[k].as_py())
            own = batch.column("own").slice(k, 1).flatten()
            start, run, anchor, common = (own.field(c).to_numpy(zero_copy_only=False) for c in ("start", "run", "anchor", "common"))
            parts = [(start[~common], run[~common], anchor[~common])]
            for s, r in zip(start[common].tolist(), run[common].tolist(), strict=True):
                wide, _, at, runs = stretches(data[s : s + r + LENGTH - 1], WIDE_GRAM)
                parts.append((at + s, runs, wide.view(np.int64)))
            start, run, anchor = (np.concatenate(c) for c in zip(*parts, strict=True))
            text = data.tobytes()
            pieces = [text[s : s + r + LENGTH - 1] for s, r in zip(start.tolist(), run.tolist(), strict=True)]
            ids = np.full(len(start), batch.column("doc_id")[k].as_py(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(start), pa.array(run.astype(np.int32)), pa.array(anchor), pa.array(pieces, pa.binary())],
                                             names=["doc_id", "start", "run", "anchor", "bytes"])


def repeats_within(rows: pd.DataFrame) -> pd.DataFrame:
    # A stretch alone with its anchor repeats nothing.
    rows = rows[rows["anchor"].duplicated(keep=False)]
    return Shard(rows).repeats() if len(rows) else spans(np.zeros(0, np.int64), np.zeros(0, np.int64))


def across_shards(dealt: DataFrame) -> DataFrame:
    """Repeats between the shards of one anchor: the first place of each string in every shard, but for the first of all."""

    def firsts(rows: pd.DataFrame) -> pd.DataFrame:
        shard = Shard(rows)
        return pd.DataFrame({"anchor": rows["anchor"].iloc[0], "string": shard.strings().tolist(),
                             "doc_id": shard.doc_id[shard.first], "low": shard.start[shard.first]})

    strings = dealt.groupBy("bucket", "piece").applyInPandas(firsts, "anchor long, string binary, doc_id long, low long")
    equal = Window.partitionBy("anchor", "string").orderBy("doc_id", "low")
    return strings.withColumn("nth", F.row_number().over(equal)).filter("nth > 1").select("doc_id", "low", (F.col("low") + LENGTH).alias("high"))


def with_kept_bytes(docs: DataFrame, use: Callable[[bytes, bytes, int, int], tuple], added: str) -> DataFrame:
    """The rows of ``docs`` as a column ``row`` without their text, plus what ``use(whole, kept, removed bytes, removed runs)`` makes of each text."""
    rows = rows_in_order(docs).select(F.col("key").alias("doc_id"), "row.text", F.col("row").dropFields("text").alias("row"))
    marked = repeated_spans(rows.select("doc_id", "text")).groupBy("doc_id").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))
    joined = rows.join(marked, "doc_id", "left").drop("doc_id")
    made = docs.sparkSession.createDataFrame([], added).schema
    row_type = joined.select("row").schema
    for field in made:
        row_type = row_type.add(field)
    kinds = [ARROW[f.dataType.typeName()] for f in made]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in freeing(batches):
            rows = []
            for text, low, high in zip(*(batch.column(c) for c in ("text", "low", "high")), strict=True):
                data = as_bytes(text.as_py())
                depth = np.zeros(len(data) + 2, np.int64)
                if low.is_valid:
                    np.add.at(depth, low.values.to_numpy() + 1, 1)
                    np.add.at(depth, high.values.to_numpy() + 1, -1)
                gone = np.cumsum(depth)[: len(data) + 1] > 0
                rows.append(use(data.tobytes(), data[~gone[1:]].tobytes(), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum())))
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, columns, kinds)], names=row_type.names)

    return joined.mapInArrow(apply, row_type)


ARROW = {"long": pa.int64(), "string": pa.string()}


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, removed bytes and runs, and the SHA-256 of what is left."""
    return with_kept_bytes(docs.select("doc_id", "text"), lambda whole, kept, removed, runs: (
        len(whole), removed, runs, hashlib.sha256(kept).hexdigest()), "n_bytes long, n_removed long, n_spans long, kept_sha256 string").select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text`` and ``n_chars`` counted anew; texts of which nothing is left go.

    Where a cut splits a character, its remaining bytes go too.
    """
    def rest(whole: bytes, kept: bytes, removed: int, runs: int) -> tuple[str, int]:
        text = kept.decode("utf-8", "ignore")
        return text, len(text)

    new = {"text": "text", "n_chars": "n_chars"}
    cut = with_kept_bytes(docs, rest, "text string, n_chars long")
    return cut.filter("text != ''").select(*(F.col(new.get(c, f"row.`{c}`")).alias(c) for c in docs.columns))
