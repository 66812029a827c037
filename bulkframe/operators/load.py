"""Bulk inserts into a tenant-partitioned table: atomic or committed batch by batch.

A load validates its target before reading data, stages the mapped rows once so that the rows
checked are the rows written, runs every constraint scan, and only then appends in a single
write job. Batches are numbered from positions, ``(position - 1) div batch_size + 1``; they
are reported, not used to cut files, and no job runs per batch. The staged rows are counted
against the rows sent before the write, so a mismatch leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkframe.sources.store import PartitionedTable
from bulkframe.spec import BulkError, WriteResult


def write_counted(table: PartitionedTable, rows: DataFrame, expected: int, batches: int) -> WriteResult:
    """Append staged ``rows`` in one job once they are ``expected`` rows; otherwise write nothing."""
    found = rows.count()
    if found != expected:
        raise BulkError(f"{found} rows are staged but {expected} were sent", rule="count")
    if found == 0:
        return WriteResult(0, 0)
    table.append(rows)
    return WriteResult(found, batches)


def first_violation(violations: DataFrame, batch_size: int):
    """``(count, first_position, first_batch)`` of a violation report, from one aggregation."""
    row = violations.agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("p")).collect()[0]
    if row["n"] == 0:
        return 0, None, None
    return int(row["n"]), int(row["p"]), (int(row["p"]) - 1) // batch_size + 1


def bulk_insert(table: PartitionedTable, rows: DataFrame, violations: DataFrame, *, batch_size: int,
                mode: str = "atomic", positioned: int | None = None, groups: tuple[str, ...] = ()) -> WriteResult:
    """Append staged ``rows`` (with ``position`` and ``batch_no``) unless ``violations`` say no.

    ``atomic``: any violation writes nothing. ``per_batch``: batches before the one holding
    the first violating position are written, that batch and later ones are not. Either way a
    violation raises :class:`BulkError` naming the position and batch, after any write.

    ``positioned``, when given, is the number of input records numbered 1..n, of which
    ``rows`` holds the mapped ones; a record that maps to no row must be reported as a
    violation at its position. Every position before the first violation then holds a row,
    so the rows and batches to write follow from the numbers alone, and the count of the
    staged rows checks them.

    ``groups`` name the columns that positions restart in (one load per route, say); batches
    are counted per group. ``positioned`` is only meaningful without groups.
    """
    if mode not in ("atomic", "per_batch"):
        raise ValueError("mode must be 'atomic' or 'per_batch'")
    n_bad, first_pos, first_batch = first_violation(violations, batch_size)
    if n_bad and mode == "atomic":
        raise BulkError(f"load rejected at position {first_pos} (batch {first_batch})",
                        position=first_pos, batch=first_batch)
    keep = rows if not n_bad else rows.where(F.col("batch_no") < first_batch)
    if positioned is not None and not groups:
        n = positioned if not n_bad else min(positioned, (first_batch - 1) * batch_size)
        expected, batches = n, -(-n // batch_size)
    else:
        stats = keep.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(*groups, "batch_no").alias("b")).collect()[0]
        expected, batches = int(stats["n"]), int(stats["b"])
    result = write_counted(table, keep, expected, batches)
    if n_bad:
        err = BulkError(f"batch {first_batch} rejected at position {first_pos}", position=first_pos,
                        batch=first_batch)
        err.result = result
        raise err
    return result
