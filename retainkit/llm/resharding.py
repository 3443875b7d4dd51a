"""Resharding that moves the fewest bytes, by a minimum-cost flow.

Documents lie in old shards of uneven size; the new shards get equal or given capacities.  Each old
shard is a row of blocks (documents of similar size).  A minimum-cost flow from old sizes to
new capacities, in which staying is free and moving costs per byte, says how many bytes go from
where to where.  First the largest documents move, which keeps the number of moves low.  Further
passes move the smallest ones, to even out what the first left by the size of the documents at
its cuts.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainkit.llm.common import documents, stored, text_of
from retainkit.session import ensure_checkpoint_dir

BLOCK = ["shard", "size_class", "block"]
#: Blocks of each size class in a shard.  A task sorts one block at a time.
BLOCKS = 64


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Amounts from each source to each target at the least total cost.

    Sends along shortest paths in the residual network until the supply is placed.
    """
    n, m = len(supply), len(capacity)
    left, room = list(supply), list(capacity)
    flow = [[0] * m for _ in range(n)]
    while any(left):
        # Distance of each source and target from the sources that still have supply.
        source = [0 if x else None for x in left]
        target: list[int | None] = [None] * m
        via_source: list[int | None] = [None] * n
        via_target: list[int | None] = [None] * m
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if source[i] is not None and (target[j] is None or source[i] + cost[i][j] < target[j]):
                        target[j], via_target[j], changed = source[i] + cost[i][j], i, True
                    if flow[i][j] and target[j] is not None and (source[i] is None or target[j] - cost[i][j] < source[i]):
                        source[i], via_source[i], changed = target[j] - cost[i][j], j, True
        end = min((j for j in range(m) if room[j]), key=lambda j: target[j])
        path, j = [], end
        while True:
            i = via_target[j]
            path.append((i, j, 1))
            if via_source[i] is None:
                break
            j = via_source[i]
            path.append((i, j, -1))
        amount = min([left[i], room[end], *(flow[a][b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a][b] += sign * amount
        left[i] -= amount
        room[end] -= amount
    return flow


def _moved(rows: DataFrame, capacities: Sequence[int], largest_first: bool) -> DataFrame:
    """``rows`` (doc_id, size, shard, ...) with the new shard in place of the old.

    ``capacities`` are relative: shards share all bytes in these proportions.
    """
    spark = rows.sparkSession
    rows = rows.withColumns(
        {"size_class": F.floor(F.log2("size")).cast("int"), "block": F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(BLOCKS)).cast("int")}
    )
    # At most shards x size classes (under 32) x BLOCKS rows reach the driver.
    sizes = [tuple(r) for r in rows.groupBy(*BLOCK).agg(F.sum("size")).collect()]
    sizes.sort(key=lambda x: (x[0], -x[1] if largest_first else x[1], x[2]))
    if not sizes:
        return rows.drop("size_class", "block")
    shards = len(capacities)
    supply = [0] * max(shards, sizes[-1][0] + 1)
    for shard, _, _, size in sizes:
        supply[shard] += size
    total = sum(supply)
    upto = [total * part // sum(capacities) for part in accumulate(capacities, initial=0)]
    flow = cheapest_flow(supply, [b - a for a, b in pairwise(upto)], [[int(i != j) for j in range(shards)] for i in range(len(supply))])
    ends: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for i, row in enumerate(flow):
        at = 0
        for j in sorted(range(shards), key=lambda j: j == i):  # what stays comes last
            if row[j]:
                at += row[j]
                ends[i].append((at, j))
    cuts, before = [], defaultdict(int)
    for shard, size_class, block, size in sizes:
        start = before[shard]
        before[shard] += size
        inside = [(end - start, j) for end, j in ends[shard] if end > start]
        cut = next(n for n, (end, _) in enumerate(inside) if end >= size)
        cuts.append((shard, size_class, block, inside[: cut + 1]))
    table = spark.createDataFrame(cuts, "shard int, size_class int, block int, cuts array<struct<upto:bigint,target:int>>")
    order = Window.partitionBy(*BLOCK).orderBy(F.desc("size") if largest_first else "size", "doc_id", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.sum("size").over(order) - F.col("size") / 2
    return (
        rows.join(F.broadcast(table), BLOCK)
        .withColumn("middle", middle)
        .withColumn("shard", F.expr("filter(cuts, c -> c.upto >= middle)[0].target"))
        .drop("size_class", "block", "cuts", "middle")
    )


def row_key(docs: DataFrame) -> Column:
    """128 bits that only rows equal in all columns share."""
    # Maps can't be hashed, but their text can.
    columns = [F.col(f"`{f.name}`").cast("string") if "map<" in f.dataType.simpleString() else F.col(f"`{f.name}`") for f in docs.schema]
    values = [*columns, *(c.isNull() for c in columns)]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def text_size() -> Column:
    return (F.octet_length(text_of()) + 8).cast("bigint").alias("size")


def text_crc32() -> Column:
    return F.crc32(text_of().cast("binary")).alias("text_crc32")


def resharded(docs: DataFrame, old_shard: Column, shards: int, capacities: Sequence[int] | None = None, passes: int = 3) -> DataFrame:
    """doc_id, size, text_crc32, old_shard, shard, slot and row_key, one row per document.

    ``size`` is the text's length in UTF-8 plus 8 bytes; a missing text has no bytes.
    ``old_shard`` gives numbers from 0 on; there may be more or fewer old shards than new ones.
    The ``shards`` new ones share all bytes evenly, or in the proportions of ``capacities``.  Slots
    count from 0 without gaps in each shard.  Documents without a doc_id and repeated rows are placed like any other.
    """
    rows = stored(
        docs.select(
            "doc_id",
            text_size(),
            text_crc32(),
            row_key(docs).alias("row_key"),
            old_shard.cast("int").alias("old_shard"),
            old_shard.cast("int").alias("shard"),
        )
    )
    for n in range(passes):
        rows = stored(_moved(rows, capacities or [1] * shards, largest_first=n == 0))
    # Number each shard's rows block by block, so no task holds a whole shard.
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(BLOCKS * 8)).cast("int"))
    at, counts = defaultdict(int), []
    for shard, block, n in sorted(tuple(r) for r in rows.groupBy("shard", "block").count().collect()):
        counts.append((shard, block, at[shard]))
        at[shard] += n
    first = rows.sparkSession.createDataFrame(counts, "shard int, block int, first bigint")
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32"))
    return rows.join(F.broadcast(first), ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "old_shard", "shard", (F.col("first") + place - 1).alias("slot"), "row_key"
    )


def rewrite_affected(docs: DataFrame, placed: DataFrame, path: str) -> list[int]:
    """Write the new files of every shard that gained or lost documents; returns their numbers.

    ``path`` gets one folder for each of them, with files that are sorted by slot.  The other
    shards' files stay as they are.  Rows that are equal in all columns take the places of their
    key in turn.  Columns of ``docs`` named shard or slot give way to the new ones.
    """
    moved = placed.filter("shard != old_shard")
    changed = sorted(r[0] for r in moved.selectExpr("explode(array(shard, old_shard))").distinct().collect())
    row, place = F.struct("*").alias("document"), F.struct("shard", "slot").alias("place")
    both = docs.select(row_key(docs).alias("row_key"), row).unionByName(placed.select("row_key", place), allowMissingColumns=True)
    # Documents and places of a key are dealt out together, once; both steps below stay in the partition.
    turn = Window.partitionBy("row_key", F.col("place").isNull()).orderBy("place.shard", "place.slot")
    same = Window.partitionBy("row_key", "turn")
    met = both.repartition("row_key").withColumn("turn", F.row_number().over(turn)).withColumn("place", F.max("place").over(same))
    kept = [F.col(f"document.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    rows = met.filter(F.col("document").isNotNull() & F.col("place.shard").isin(changed)).select(*kept, "place.*")
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return changed


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that lie by source in 24 shards, moved so that the shards get equal bytes.

    The files of all affected shards are written anew; their rows are described as read from there.
    """
    docs, old_shard = documents(spark, folder), F.pmod(F.xxhash64("source"), F.lit(24)).cast("int").alias("old_shard")
    placed = stored(resharded(docs, old_shard, shards=24))
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/shards-{uuid.uuid4().hex}"
    changed = rewrite_affected(docs, placed, path)
    columns = ["doc_id", "size", "text_crc32", "shard", "slot", "old_shard"]
    written = spark.read.schema(docs.withColumns({"slot": F.lit(0).cast("bigint"), "shard": F.lit(0)}).schema).parquet(path)
    rows = written.select("doc_id", text_size(), text_crc32(), "shard", "slot", old_shard).unionByName(placed.filter(~F.col("shard").isin(changed)).select(columns))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")
