"""One-based positions and batch numbers over an ordered input, without a one-task window.

A DataFrame has no order, but batch numbers and error positions need one. Instead of a
window over each group, which would send a hot group to a single task, rows are range
partitioned on (group, order) so that a large group is spread over many partitions. Each
partition numbers its rows locally; a small table of per-partition run lengths then gives the
offset of every (partition, group) run, and a broadcast join adds it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkframe.session import materialize

# Offsets tables with up to this many (partition, group) runs are broadcast.
MAX_BROADCAST_RUNS = 200_000


def with_positions(df: DataFrame, order_by: list[str], partition_by: list[str] | None = None,
                   position: str = "position", num_partitions: int | None = None,
                   stats: dict | None = None) -> DataFrame:
    """Add ``position``: 1..n within each ``partition_by`` group in ``order_by`` order.

    ``order_by`` should be unique within a group, or rows that tie on it should be identical;
    otherwise tied rows may swap positions. The numbered rows are written once under the
    shared root, so positions stay stable when tasks are retried. ``stats``, when given,
    receives ``rows`` (rows numbered) and ``runs`` (size of the offsets table).
    """
    groups = list(partition_by or [])
    # Rows that tie on (groups, order_by) are identical copies, so their relative order does
    # not matter; the scan-order id breaks the tie so that the range partitioner can split a
    # key with many copies over several partitions instead of one.
    keys = groups + list(order_by) + ["_bf_tie"]
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.withColumn("_bf_tie", F.monotonically_increasing_id())
                .repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_bf_part", F.spark_partition_id())
                .withColumn("_bf_row", F.monotonically_increasing_id()))
    numbered = materialize(numbered, "positions")

    runs = (numbered.groupBy("_bf_part", *groups)
            .agg(F.min("_bf_row").alias("_bf_first"), F.count(F.lit(1)).alias("_bf_rows")))
    earlier = Window.partitionBy(*groups).orderBy("_bf_part").rowsBetween(Window.unboundedPreceding, -1)
    group_alias = [f"_bf_g{i}" for i in range(len(groups))]
    offsets = runs.select(F.col("_bf_part").alias("_bf_o_part"),
                          *[F.col(g).alias(a) for g, a in zip(groups, group_alias)],
                          "_bf_first", "_bf_rows",
                          F.coalesce(F.sum("_bf_rows").over(earlier), F.lit(0)).alias("_bf_before"))
    # One row per (partition, group) run: written once, so that every consumer of the
    # positions reads this small table instead of aggregating the numbered rows again.
    offsets = materialize(offsets, "position-offsets")
    size = offsets.agg(F.count(F.lit(1)).alias("runs"), F.sum("_bf_rows").alias("rows")).collect()[0]
    if stats is not None:
        stats["runs"], stats["rows"] = int(size["runs"]), int(size["rows"] or 0)
    offsets = offsets.drop("_bf_rows")
    # At most (partitions + groups) runs exist; broadcast only when that count is checked.
    if size["runs"] <= MAX_BROADCAST_RUNS:
        offsets = F.broadcast(offsets)
    cond = numbered["_bf_part"] == F.col("_bf_o_part")
    for g, a in zip(groups, group_alias):
        cond = cond & numbered[g].eqNullSafe(F.col(a))
    pos = F.col("_bf_before") + F.col("_bf_row") - F.col("_bf_first") + 1
    return numbered.join(offsets, cond, "inner").select(
        *[numbered[c] for c in df.columns], pos.cast("bigint").alias(position))


def batch_number(position: Column | str, batch_size: int) -> Column:
    """Batch of a one-based position: (position - 1) div batch_size + 1."""
    if batch_size <= 0:
        raise ValueError("batch size must be positive")
    p = F.col(position) if isinstance(position, str) else position
    return (F.floor((p - 1) / F.lit(batch_size)) + 1).cast("bigint")


def batch_starts(keys: DataFrame, order_by: str, partition_by: list[str], batch_size: int) -> DataFrame:
    """``(*partition_by, batch_no, first)``: the ``order_by`` value that each batch of a group starts with.

    Only the group and the order column are sorted. ``order_by`` must be an integer.
    """
    numbered = with_positions(keys.select(*partition_by, order_by), [order_by], partition_by, position="_bf_pos")
    starts = numbered.where((F.col("_bf_pos") - 1) % batch_size == 0)
    return materialize(starts.select(*partition_by, batch_number("_bf_pos", batch_size).alias("batch_no"),
                                     F.col(order_by).cast("bigint").alias("first")), "batch-starts")


def with_batches(rows: DataFrame, starts: DataFrame, order_by: str, partition_by: list[str]) -> DataFrame:
    """Add ``batch_no`` to rows by looking up which batch of :func:`batch_starts` their order falls in.

    Rows are neither sorted nor, while the batches are few enough to broadcast, shuffled. Each group's order
    is cut into about as many cells of equal width as it has batches, so that the lookup is a join on the
    cell. Copies with equal order all take the last batch that one of them is in.
    """
    few = starts.count() <= MAX_BROADCAST_RUNS
    small = F.broadcast if few else (lambda df: df)
    following = starts.select(*partition_by, (F.col("batch_no") - 1).alias("batch_no"), F.col("first").alias("_bf_next"))
    spans = starts.groupBy(*partition_by).agg(F.min("first").alias("_bf_low"), F.max("first").alias("_bf_high"), F.count(F.lit(1)).alias("_bf_n"))
    spans = spans.withColumn("_bf_width", F.expr("(_bf_high - _bf_low) div _bf_n + 1")).drop("_bf_n")
    last = F.coalesce(F.col("_bf_next") - 1, F.col("_bf_high"))
    cells = (starts.withColumnRenamed("first", "_bf_first").join(following, [*partition_by, "batch_no"], "left").join(spans, partition_by)
             .where(last >= F.col("_bf_first")).withColumn("_bf_last", last)
             .select(*partition_by, "batch_no", "_bf_first", "_bf_next", F.explode(F.expr(
                 "sequence((_bf_first - _bf_low) div _bf_width, (_bf_last - _bf_low) div _bf_width)")).alias("_bf_cell")))
    order = F.col(order_by)
    placed = rows.join(small(spans), partition_by).withColumn("_bf_seen", F.least(order, "_bf_high")).withColumn(
        "_bf_cell", F.expr("(_bf_seen - _bf_low) div _bf_width"))
    hit = (F.col("_bf_first") <= order) & (F.col("_bf_next").isNull() | (order < F.col("_bf_next")))
    return placed.join(small(cells), [*partition_by, "_bf_cell"]).where(hit).select(*[F.col(f"`{c}`") for c in rows.columns], "batch_no")


# Batches that one row is expanded into at once.
BATCHES_PER_ROW = 1 << 20


def batch_ranges(counts: DataFrame, rows_col: str, batch_size: int, keys: list[str]) -> DataFrame:
    """Expand per-group row counts into consecutive batches of at most ``batch_size`` rows.

    Positions are consecutive, so each batch's range follows from the count alone and no
    row needs to be numbered. The batches of a large group are listed by many tasks.
    """
    if batch_size <= 0:
        raise ValueError("batch size must be positive")
    b = F.lit(batch_size).cast("bigint")
    n = F.col(rows_col).cast("bigint")
    # Whole-number division: doubles would round the largest counts.
    sized = counts.where(n > 0).select(*keys, n.alias("_bf_n"), F.expr(f"({rows_col} - 1) div {batch_size} + 1").cast("bigint").alias("_bf_batches"))
    parts = sized.select("*", F.explode(F.expr(f"sequence(0L, (_bf_batches - 1) div {BATCHES_PER_ROW})")).alias("_bf_part"))
    first_batch = F.col("_bf_part") * BATCHES_PER_ROW + 1
    exploded = parts.repartition(*keys, "_bf_part").select(*keys, "_bf_n", F.explode(F.sequence(
        first_batch, F.least(first_batch + (BATCHES_PER_ROW - 1), "_bf_batches"))).alias("batch_no"))
    first = (F.col("batch_no") - 1) * b + 1
    last = F.least(F.col("batch_no") * b, F.col("_bf_n"))
    return exploded.select(*keys, "batch_no", first.alias("first_position"), last.alias("last_position"),
                           (last - first + 1).alias("rows"))
