"""Nearest neighbours among very many providers, by random projection trees.

Each tree cuts the providers in halves by random directions until a leaf holds about
``LEAF`` of them. Neighbours are searched within leaves, and the best of all trees are
kept. The cuts are fitted on a bounded sample; every provider is placed in every tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxwatch.functions.columns import log10p1
from rxwatch.schemas import CLUSTER_FEATURES

TREES = 8
LEAF = 1500
#: Providers on which the cuts are fitted, at most about.
SAMPLE = 200_000
PLACED = "tree int, leaf int, npi long, point array<double>"
FOUND = "npi long, peer_npi long, distance double"


def standard_points(measures: DataFrame, features=CLUSTER_FEATURES) -> DataFrame:
    """(npi, point): logged measures with mean 0 and deviation 1 over all rows."""
    logged = measures.select("npi", *(F.coalesce(log10p1(F.col(f).cast("double")), F.lit(0.0)).alias(f) for f in features))
    row = logged.agg(*(F.avg(f).alias(f"m_{f}") for f in features), *(F.stddev_pop(f).alias(f"s_{f}") for f in features)).first()
    return logged.select("npi", F.array(*((F.col(f) - F.lit(row[f"m_{f}"] or 0.0)) / F.lit(row[f"s_{f}"] or 1.0) for f in features)).alias("point"))


class Tree:
    """Cuts in the order of a binary heap: node k has the children 2k + 1 and 2k + 2."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        random = np.random.default_rng(seed)
        self.depth, nodes = depth, (1 << depth) - 1
        self.directions = random.normal(size=(nodes, sample.shape[1]))
        self.cuts = np.zeros(nodes)
        at = np.zeros(len(sample), np.int64)
        for level in range(depth):
            heights = np.einsum("ij,ij->i", sample, self.directions[at])
            order = np.lexsort((heights, at))
            starts = np.flatnonzero(np.diff(at[order], prepend=-1))
            sizes = np.diff(starts, append=len(order))
            self.cuts[at[order[starts]]] = heights[order[starts + sizes // 2]]
            at = 2 * at + 1 + (heights >= self.cuts[at])

    def leaves(self, points: np.ndarray) -> np.ndarray:
        at = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            at = 2 * at + 1 + (np.einsum("ij,ij->i", points, self.directions[at]) >= self.cuts[at])
        return at


def best_in_leaf(rows: pa.Table, peers: int) -> pa.Table:
    """The nearest ``peers`` of each provider among those of its leaf; a leaf of equal points may be very large, so it is cut in blocks."""
    npi = rows.column("npi").to_numpy()
    order = np.argsort(npi)
    points = rows.column("point").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(npi), -1)[order]
    npi, found = npi[order], []
    for block in np.array_split(np.arange(len(npi)), max(1, len(npi) // (4 * LEAF))):
        ids, own = npi[block], points[block]
        keep = min(peers, len(ids) - 1)
        for k in range(0, len(ids) if keep else 0, 256):
            part = own[k : k + 256]
            distance = np.zeros((len(part), len(own)))
            for column in range(own.shape[1]):
                distance += (part[:, column, None] - own[None, :, column]) ** 2
            distance[np.arange(len(part)), np.arange(k, k + len(part))] = np.inf
            near = np.argpartition(distance, keep - 1, axis=1)[:, :keep]
            found.append((np.repeat(ids[k : k + 256], keep), ids[near].ravel(), np.sqrt(np.take_along_axis(distance, near, 1)).ravel()))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, t) for t in (np.int64, np.int64, float)]
    return pa.table(dict(zip(("npi", "peer_npi", "distance"), columns, strict=True)))


def nearest_peers(points: DataFrame, peers: int = 10, seed: int = 42) -> DataFrame:
    """npi, rank, peer_npi and distance of the ``peers`` nearest others of every row of ``points`` (npi unique, point)."""
    n = points.count()
    depth = max(0, int(np.ceil(np.log2(max(n, 1) / LEAF))))
    sample = points.select("point") if n <= SAMPLE else points.where(
        F.pmod(F.xxhash64("npi"), F.lit(1_000_000)) < int(1_000_000 * SAMPLE / n)).select("point")
    rows = np.array([r["point"] for r in sample.collect()]) if depth else np.zeros((0, 1))
    trees = [Tree(rows, depth, seed + k) for k in range(TREES if depth else 1)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            for k, tree in enumerate(trees):
                leaves = tree.leaves(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(leaves), k, np.int32)), pa.array(leaves.astype(np.int32)),
                                                  batch.column("npi"), batch.column("point")], names=["tree", "leaf", "npi", "point"])

    found = points.select("npi", "point").mapInArrow(place, PLACED).groupBy("tree", "leaf").applyInArrow(
        lambda leaf: best_in_leaf(leaf, peers), FOUND)
    nearest = Window.partitionBy("npi").orderBy("distance", "peer_npi")
    # Dealt by provider once, for both the grouping and the ranking.
    once = found.repartition("npi").groupBy("npi", "peer_npi").agg(F.min("distance").alias("distance"))
    return once.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= peers).select("npi", "rank", "peer_npi", "distance")
