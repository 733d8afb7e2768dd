"""Resharding of stored documents that moves the fewest bytes.

A sharded table is a folder ``shard=<i>/part=<k>`` of Parquet files; each part
holds a few blocks of documents, and a block is the set of documents of a shard
with the same hash. From the bytes per shard and the new capacities a
minimum-cost flow says how many bytes go from where to where; blocks are chosen
to carry that flow, and only the parts that lose a block are written again.

Null texts have no bytes, null ids hash like any value, repeated rows stay
together in one block, and an empty table stays empty. The driver holds one
number per shard and block, never a document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTS = 8
BLOCKS = 512


def write_shards(docs: DataFrame, path: str) -> StructType:
    """Store ``docs`` (with a ``shard`` column) as a sharded table in the new folder ``path``; returns the table's columns.

    A table without rows leaves no file to read them from.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")
    placed = docs.withColumn("block", block).withColumn("part", F.floor(F.col("block") * PARTS / BLOCKS).cast("int"))
    placed.repartitionByRange("shard", "part", "block").write.partitionBy("shard", "part").parquet(path)
    return placed.schema


def cheapest_flow(supply: Sequence[int], room: Sequence[int],
                  cost: Callable[[int, int], int] = lambda i, j: int(i != j)) -> dict[tuple[int, int], int]:
    """Bytes from each old shard to each new one at the least total cost; by default a byte that stays is free.

    Successive cheapest augmenting paths over the shards; ``room`` must add up to
    at least the supply.
    """
    left, free, flow = list(supply), list(room), defaultdict(int)
    while any(left):
        dist = {("old", i): (0, None) for i, n in enumerate(left) if n}
        changed = True
        while changed:  # Bellman-Ford: edges back along existing flow have negative cost
            changed = False
            for i in range(len(supply)):
                for j in range(len(room)):
                    a, b, c = ("old", i), ("new", j), cost(i, j)
                    if a in dist and dist[a][0] + c < dist.get(b, (float("inf"),))[0]:
                        dist[b], changed = (dist[a][0] + c, a), True
                    if flow[i, j] and b in dist and dist[b][0] - c < dist.get(a, (float("inf"),))[0]:
                        dist[a], changed = (dist[b][0] - c, b), True
        end = min((j for j in range(len(room)) if free[j] and ("new", j) in dist), key=lambda j: dist["new", j][0])
        path, at = [], ("new", end)
        while at is not None:
            path.append(at)
            at = dist[at][1]
        steps = list(zip(path[1:], path, strict=False))
        amount = min([left[path[-1][1]], free[end], *(flow[b[1], a[1]] for a, b in steps if a[0] == "new")])
        for a, b in steps:
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[-1][1]] -= amount
        free[end] -= amount
    return {k: n for k, n in flow.items() if n}


def choose_blocks(sizes: dict[tuple[int, int], int], flow: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """The new shard of every (old shard, block): blocks that fit carry each transfer, the rest stay.

    Blocks are tried part by part, so that few parts lose any; what is left of a
    transfer is smaller than every block that stays.
    """
    to = {at: at[0] for at in sizes}
    own = defaultdict(list)
    for shard, block in sorted(sizes):
        own[shard].append(block)
    leaves = {i for i, _ in own.items() if (i, i) not in flow}
    for (i, j), amount in sorted(flow.items(), key=lambda x: -x[1]):
        if i == j:
            continue
        for block in own[i]:
            if to[i, block] == i and 0 < sizes[i, block] <= amount:
                to[i, block] = j
                amount -= sizes[i, block]
    for i in leaves:  # a shard that keeps nothing: its last blocks follow its largest transfer
        target = max((n, -j) for (a, j), n in flow.items() if a == i)[1] * -1 if any(a == i for a, _ in flow) else i
        to |= {(i, b): target for b in own[i] if to[i, b] == i}
    return to


def reshard(spark: SparkSession, path: str, target: str, shards: int, size: str = "size",
            columns: StructType | None = None) -> DataFrame:
    """Spread the sharded table in ``path`` evenly over ``shards`` shards; ``columns`` is what ``write_shards`` returned.

    Parts that lose a block are written to the new folder ``target``; the others
    are read where they are. Returns all documents with their new ``shard`` and
    what ``with_slots`` needs to number them.
    """
    stored = (spark.read.schema(columns) if columns else spark.read).parquet(path)
    stats = stored.groupBy("shard", "part", "block").agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    sizes = {(r["shard"], r["block"]): r["bytes"] or 0 for r in stats}
    total, supply = sum(sizes.values()), [0] * (1 + max((s for s, _ in sizes), default=0))
    for (shard, _), n in sizes.items():
        supply[shard] += n
    room = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    to = choose_blocks(sizes, cheapest_flow(supply, room))
    moves, first = [], defaultdict(int)
    for r in sorted(stats, key=lambda r: (r["shard"], r["block"])):
        new = to[r["shard"], r["block"]]
        moves.append((r["shard"], r["block"], new, first[new]))
        first[new] += r["rows"]
    plan = F.broadcast(spark.createDataFrame(moves, "old_shard int, block int, new_shard int, first_slot long"))
    touched = sorted({(r["shard"], r["part"]) for r in stats if to[r["shard"], r["block"]] != r["shard"]})
    lost = F.col("shard") * PARTS + F.col("part")
    codes = [s * PARTS + p for s, p in touched]
    placed = (stored.withColumnRenamed("shard", "old_shard").join(plan, ["old_shard", "block"]))
    if codes:
        (placed.filter((F.col("old_shard") * PARTS + F.col("part")).isin(codes)).withColumnRenamed("new_shard", "shard")
         .write.partitionBy("shard").parquet(target))
        rewritten = spark.read.parquet(target).withColumnRenamed("shard", "new_shard")
        placed = (stored.filter(~lost.isin(codes)).withColumnRenamed("shard", "old_shard")
                  .join(plan, ["old_shard", "block"]).unionByName(rewritten))
    return placed.withColumnRenamed("new_shard", "shard")


def with_slots(placed: DataFrame) -> DataFrame:
    """Number the documents of each shard from 0 without gaps: by block, then by id and content."""
    within = Window.partitionBy("old_shard", "block").orderBy("doc_id", "text_crc32")
    return placed.withColumn("slot", F.col("first_slot") + F.row_number().over(within) - 1)
