"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Ids lie on a ring that each shard joins at many points, and belong to the next point clockwise.
No shard takes more than a little over its fair share of bytes: what doesn't fit goes on to the
next shard with room. So shards stay equal, and a change in their number moves few documents.
The ring is cut into a fixed number of cells that are placed whole, so the placement works on one
small row for each cell, however many documents there are.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bulkframe.session import materialize

SHARDS = 16
VIRTUAL_NODES = 128
SLACK = 0.0005
CELLS = 1 << 16
PARTS = 64


def _point(shard: int, node: int) -> float:
    return int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big") / 2**64 * CELLS


def place_cells(cells: Sequence[tuple[int, int]], shards: int, virtual_nodes: int = VIRTUAL_NODES,
                slack: float = SLACK) -> list[int]:
    """A shard for each ``(cell, bytes)``: the first clockwise with room for it.

    Large cells go first, so that small ones level the shards. If no shard has room, the emptiest
    one takes the cell.
    """
    ring = sorted((_point(s, v), s) for s in range(shards) for v in range(virtual_nodes))
    points = [p for p, _ in ring]
    room = [(1 + slack) * sum(b for _, b in cells) / shards] * shards
    placed = [0] * len(cells)
    for i in sorted(range(len(cells)), key=lambda i: (-cells[i][1], cells[i][0], i)):
        cell, size = cells[i]
        at = bisect_left(points, cell)
        found = next((s for _, s in ring[at:] + ring[:at] if room[s] >= size), None) if max(room) >= size else None
        shard = room.index(max(room)) if found is None else found
        room[shard] -= size
        placed[i] = shard
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS, slack: float = SLACK) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1; a null text has none. Slots number the rows of a
    shard from 0 without gaps. Ids decide the place on the ring; a cell that is heavy for its
    shard, as when one id is repeated very often, is placed in parts. Null ids share one place.
    Other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell"),
        F.pmod(F.spark_partition_id(), F.lit(PARTS)).alias("part")), "ring")
    total = rows.agg(F.sum("size")).collect()[0][0] or 0
    # At most PARTS * shards cells are this heavy, which bounds the number of parts.
    heavy = [r["cell"] for r in rows.groupBy("cell").agg(F.sum("size").alias("size")).where(F.col("size") * PARTS * shards > total)
             .select("cell").collect()]
    rows = rows.withColumn("part", F.when(F.col("cell").isin(heavy), F.col("part")).otherwise(0)) if heavy else rows.withColumn("part", F.lit(0))
    cells = sorted(tuple(r) for r in rows.groupBy("cell", "part").agg(F.sum("size"), F.count(F.lit(1))).collect())
    next_slot, plan = [0] * shards, []
    for (cell, part, _, count), shard in zip(cells, place_cells([(c[0], c[2]) for c in cells], shards, slack=slack)):
        plan.append((cell, part, shard, next_slot[shard]))
        next_slot[shard] += count
    places = docs.sparkSession.createDataFrame(plan, "_cell int, _part int, shard int, first_slot bigint")
    within = F.row_number().over(Window.partitionBy("cell", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("within", within)
            .join(F.broadcast(places), (F.col("cell") == F.col("_cell")) & (F.col("part") == F.col("_part")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("within")).alias("slot")))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document; the shards' sizes are near equal."""
    placed = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
