"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are dealt by hash into buckets of about ``BUCKET_ROWS`` rows and each
bucket is packed by itself, longest document first: a document goes where the
least room stays free; if it fits nowhere, a sequence of the length with the
least cost per token that can still be filled is opened. At the end every
sequence shrinks to the shortest permitted length that holds its contents.

Documents longer than the longest sequence are cut into full sequences and a
rest; nothing is dropped. Null or negative lengths count as 0 and take no room.
Ties go by document id, so a rerun of a lost task packs the same way.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQUENCE_LENGTHS = (2048, 4096, 8192, 16384)
#: A sequence costs its length, this fixed overhead, and attention that grows with the square of the length.
SEQUENCE_OVERHEAD = 256
ATTENTION_LENGTH = 65_536
BUCKET_ROWS = 20_000
PLACEMENT = "doc_id long, piece long, piece_start long, piece_length long, bucket long, bin long, bin_start long, capacity long"


def byte_length(text: Column) -> Column:
    """Length of a text for a byte-level model: its UTF-8 bytes and one end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sequence_cost(length: int) -> float:
    return SEQUENCE_OVERHEAD + length + length * length / ATTENTION_LENGTH


def fill_bins(lengths: Sequence[int], permitted: Sequence[int]):
    """Best-fit of lengths in the given (descending) order; returns bin, offset per item and capacity per bin."""
    permitted = sorted(permitted)
    ahead = int(np.sum(lengths))
    room: list[tuple[int, int]] = []  # free tokens and bin, ascending
    opened, used = [], []
    bins, starts = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, n in enumerate(map(int, lengths)):
        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            size = min((c for c in permitted if c >= n), key=lambda c: (sequence_cost(c) / max(1, min(c, ahead)), c))
            free, b = size, len(opened)
            opened.append(size)
            used.append(0)
        bins[i], starts[i] = b, used[b]
        used[b] += n
        ahead -= n
        if free > n:
            insort(room, (free - n, b))
    shrunk = [permitted[bisect_left(permitted, u)] for u in used]
    return bins, starts, shrunk


def pack_bucket(rows: pd.DataFrame, permitted: Sequence[int]) -> pd.DataFrame:
    """Cut and pack the documents (doc_id, n, bucket) of one bucket."""
    longest = max(permitted)
    rows = rows.sort_values(["n", "doc_id"], ascending=[False, True], kind="stable").reset_index(drop=True)
    n = rows["n"].to_numpy(np.int64)
    pieces = np.maximum(1, -(-n // longest))
    of = np.repeat(np.arange(len(n)), pieces)
    piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    length = np.minimum(longest, n[of] - piece * longest)
    order = np.argsort(-length, kind="stable")
    bins, starts, capacity = fill_bins(length[order], permitted)
    of, piece, length = of[order], piece[order], length[order]
    return pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64").to_numpy()[of], "piece": piece,
                         "piece_start": piece * longest, "piece_length": length, "bucket": rows["bucket"].iloc[0],
                         "bin": bins, "bin_start": starts, "capacity": np.asarray(capacity, np.int64)[bins]})


def pack(docs: DataFrame, length: Column, permitted: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """Where each piece of each document goes: (bucket, bin) names the sequence, ``bin_start`` the place in it."""
    rows = docs.select("doc_id", F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long").alias("n"))
    buckets = max(1, math.ceil(docs.count() / BUCKET_ROWS))
    # Rows without an id are dealt by their length, so that they don't all meet in one bucket.
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("n"))),
                                             F.lit(buckets)).cast("long"))
    return dealt.groupBy("bucket").applyInPandas(lambda rows: pack_bucket(rows, permitted), PLACEMENT)


def sequences_of(placement: DataFrame) -> DataFrame:
    """One row per sequence: its capacity, contents and padding."""
    return placement.groupBy("bucket", "bin").agg(
        F.first("capacity").alias("capacity"), F.sum("piece_length").alias("used"),
        F.count(F.lit(1)).alias("pieces")).withColumn("padding", F.col("capacity") - F.col("used"))
