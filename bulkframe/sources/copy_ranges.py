"""Reading large COPY CSV files over many tasks.

A quoted field may hold line breaks, so where a byte range of a file starts says nothing about where a
record does. Quotes tell: text is quoted exactly where an odd number of quotes comes before it. The
first pass counts the quotes of each range, and a running sum over a file's ranges says which of them
start inside quotes. It counts records both for a range that starts inside and for one that doesn't,
so the same sum gives each range its first record number. The second pass then cuts every range into
records on its own. Records that cross a range's end come in pieces, which are joined by number.

Lines are read, cut and joined in Arrow batches; fields are split and typed by column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bulkframe.session import materialize
from bulkframe.sources.copy_csv import CopyField, parse_lines

# Up to this many byte ranges are broadcast; they are about 128 MB each unless a session changes that.
MAX_BROADCAST_RANGES = 200_000

_RANGE = ["file_name", "block"]


def copy_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, block, value``: every line of the files below ``path``, with the byte its range starts at. Only LF ends a line."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), "value")


def folder_schema(file_name: Column) -> Column:
    """The target schema that a file's folder ``target_schema=<name>`` names, or NULL."""
    name = F.regexp_extract(file_name, "/target_schema=([^/]*)/[^/]*$", 1)
    # The path is a URI, in which Spark's own escapes of the folder name are escaped once more.
    plain = F.url_decode(F.url_decode(F.replace(name, F.lit("+"), F.lit("%252B"))))
    return F.when(name != "", plain)


def _by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds lines of one range."""
    for batch in batches:
        if not len(batch):
            continue
        changed = np.zeros(len(batch) - 1, bool)
        for name in _RANGE:
            column = batch.column(name)
            changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(changed) + 1).tolist(), len(batch)]
        for low, high in zip(edges, edges[1:]):
            yield batch.slice(low, high - low)


def _quotes_before(lines: pa.Array) -> tuple[np.ndarray, int]:
    """The number of quotes before each line, and in all lines."""
    quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(quotes)
    return total - quotes, int(total[-1])


_COUNTS = pa.schema([("file_name", pa.string()), *((name, pa.int64()) for name in ("block", "quotes", "outside", "inside"))])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quotes of each range, and the records that start in it if it starts outside or inside quotes."""
    found: dict[tuple[str, int], list[int]] = {}
    for part in _by_range(batches):
        counts = found.setdefault((part.column("file_name")[0].as_py(), part.column("block")[0].as_py()), [0, 0, 0])
        before, quotes = _quotes_before(part.column("value"))
        even = int(((before + counts[0]) % 2 == 0).sum())
        counts[:] = counts[0] + quotes, counts[1] + even, counts[2] + len(part) - even
    rows = [(*key, *counts) for key, counts in found.items()]
    yield pa.RecordBatch.from_pylist([dict(zip(["file_name", "block", "quotes", "outside", "inside"], row)) for row in rows], _COUNTS)


def file_ranges(lines: DataFrame) -> DataFrame:
    """One row per byte range: ``file_name, block, quoted`` (it starts inside quotes), ``earlier`` (records that
    start before it), ``records`` (of the file) and ``unterminated`` (the file's last quote is never closed)."""
    counts = materialize(lines.select(*_RANGE, "value").mapInArrow(
        _counted, "file_name string, block bigint, quotes bigint, outside bigint, inside bigint"), "copy-ranges")
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file_name")
    known = counts.withColumn("quoted", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
    known = known.withColumn("own", F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside")))
    return known.select(*_RANGE, "quoted", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("earlier"),
                        F.sum("own").over(whole).alias("records"), (F.sum("quotes").over(whole) % 2 == 1).alias("unterminated"))


_PIECES = pa.schema([("file_name", pa.string()), ("block", pa.int64()), ("record_no", pa.int64()), ("whole", pa.bool_()), ("text", pa.string())])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each range, cut at the range's ends, as ``file_name, block, record_no, whole, text``."""
    key: dict | None = None
    quotes, record, opened, held = 0, 0, False, []

    def piece(number: int, whole: bool) -> dict:
        return {**key, "record_no": number, "whole": whole, "text": "\n".join(held)}

    for part in _by_range(batches):
        first = part.slice(0, 1).to_pylist()[0]
        here = {name: first[name] for name in _RANGE}
        if here != key:
            if held:
                yield pa.RecordBatch.from_pylist([piece(record, False)], _PIECES)
            key, quotes, record, opened, held = here, int(first["quoted"]), first["earlier"], False, []
        # The record of an unclosed quote would run to the end of its file; its text isn't needed.
        skipped = first["records"] if first["unterminated"] else -1
        lines = part.column("value")
        before, found = _quotes_before(lines)
        outside = (np.append(before, found) + quotes) % 2 == 0
        starts, ends = outside[:-1], outside[1:]
        numbers = record + np.cumsum(starts)
        single = starts & ends & (numbers != skipped)
        out = []
        for i in np.flatnonzero(~single).tolist():
            if starts[i]:
                opened, held = True, []
            if numbers[i] != skipped:
                held.append(lines[i].as_py())
                if ends[i]:
                    out.append(piece(int(numbers[i]), opened))
                    held = []
        quotes, record = quotes + found, int(numbers[-1])
        yield pa.RecordBatch.from_pylist(out, _PIECES)
        chosen = part.filter(pa.array(single))
        yield pa.record_batch([*(chosen.column(name) for name in _RANGE), pa.array(numbers[single]), pa.array(np.ones(len(chosen), bool)),
                               chosen.column("value")], schema=_PIECES)
    if held:
        yield pa.RecordBatch.from_pylist([piece(record, False)], _PIECES)


def parse_large_files(spark: SparkSession, path: str, fields: Sequence[CopyField]) -> tuple[DataFrame, DataFrame]:
    """The typed rows of all files below ``path`` that parse whole, and the other files with the reason.

    Rows are ``file_name, record_no, target_schema`` and the fields; a file with any bad record gives none and is
    listed as ``file_name, target_schema, record_no, reason`` instead, just as files parsed in one piece are. A file
    may have any size, but each record must fit into memory.
    """
    lines = copy_lines(spark, path)
    ranges = materialize(file_ranges(lines), "copy-file-ranges")
    if ranges.count() <= MAX_BROADCAST_RANGES:
        placed = lines.join(F.broadcast(ranges), _RANGE)
    else:
        # Numbers of their own keep the lines of a range in order.
        numbered = lines.withColumn("line", F.monotonically_increasing_id())
        placed = numbered.join(ranges, _RANGE).repartition(*_RANGE).sortWithinPartitions(*_RANGE, "line").drop("line")
    cut = placed.mapInArrow(_pieces, "file_name string, block bigint, record_no bigint, whole boolean, text string")
    typed = parse_lines(cut, "text", fields, "row")
    typed = materialize(typed.select("file_name", "block", "record_no", F.when(F.col("whole"), F.col("row")).alias("row"),
                                     F.when(~F.col("whole"), F.col("text")).alias("text")), "copy-records")
    in_order = F.array_sort(F.collect_list(F.struct("block", "text")))
    joined = (typed.where(F.col("text").isNotNull()).groupBy("file_name", "record_no")
              .agg(F.array_join(F.transform(in_order, lambda piece: piece["text"]), "\n").alias("text")))
    records = (typed.where(F.col("text").isNull()).select("file_name", "record_no", "row")
               .union(parse_lines(joined, "text", fields, "row").select("file_name", "record_no", "row")))

    broken = records.where(F.col("row.reason").isNotNull()).select("file_name", F.struct("record_no", F.col("row.reason").alias("reason")).alias("first"))
    unclosed = ranges.where("unterminated").select("file_name", F.struct(F.col("records").alias("record_no"), F.lit("unterminated_quote").alias("reason")))
    bad = materialize(broken.union(unclosed).groupBy("file_name").agg(F.min("first").alias("first")), "copy-bad-files")
    rows = records.join(bad, "file_name", "left_anti").select(
        "file_name", "record_no", folder_schema(F.col("file_name")).alias("target_schema"), *[F.col("row").getField(f.name).alias(f.name) for f in fields])
    return rows, bad.select("file_name", folder_schema(F.col("file_name")).alias("target_schema"), "first.*")
