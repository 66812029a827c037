"""Mixing sources to target weights by balanced sampling.

Every source has a target of words, and so a rate at which its documents are taken: whole copies
first, then a fraction for which documents are drawn. The draw is balanced by the cube method:
inclusion probabilities move, a few documents at a time, in directions that keep both the expected
words and the expected documents of the source, until each is 0 or 1. Documents are drawn in
blocks of bounded size; the few that a block leaves undecided meet in larger blocks, until one
block for each source is left to land.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.llm.dropping import with_row_names
from bulkframe.operators.positions import with_positions
from bulkframe.session import materialize

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
BLOCK_ROWS = 5000
RESERVE = 64
_EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``source, source_size``, one row for each source.

    Sources take the weights in turn, by code point with the null source last, and share
    ``total_share`` of all sizes by weight. A target stops at ``most_copies`` times its source's
    size; what is cut off is shared among the others again until no target is above its limit.
    """
    ranked = with_positions(sizes.withColumn("_last", F.col("source").isNull()), ["_last", "source"])
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = materialize(ranked.select("source", "source_size", turn.alias("weight")), "source-weights")
    limit = most_copies * F.col("source_size").cast("double")
    total = total_share * float(ranked.agg(F.sum("source_size")).collect()[0][0] or 0)
    each = 0.0  # words for each unit of weight; sources that reach their limit leave more for the others
    while True:
        full = F.col("weight") * each >= limit
        at = ranked.agg(F.sum(F.when(full, limit)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).collect()[0]
        more = (total - (at["full"] or 0.0)) / at["weight"] if at["weight"] else each
        if more <= each * (1 + 1e-12):
            return ranked.select("source", "source_size", F.least(limit, F.col("weight") * each).alias("target"))
        each = more


def _flight(units: list[list[float]], rng: random.Random, count_too: bool) -> None:
    """Move the probabilities of ``[probability, size]`` units until at most two are undecided.

    With ``count_too`` moves keep the expected number and the expected size, else only the size,
    and one unit at most stays undecided.
    """
    active: list[list[float]] = []
    need = 3 if count_too else 2
    for unit in units:
        if not _EDGE < unit[0] < 1 - _EDGE:
            continue
        active.append(unit)
        while len(active) == need:
            sizes = [u[1] for u in active]
            if count_too:
                a, b, c = sizes
                way = [b - c, c - a, a - b] if not a == b == c else [1.0, -1.0, 0.0]
            else:
                way = [sizes[1], -sizes[0]] if any(sizes) else [1.0, -1.0]
            up = min((((1 - u[0]) if w > 0 else u[0]) / abs(w) for u, w in zip(active, way) if w), default=0.0)
            down = min(((u[0] if w > 0 else (1 - u[0])) / abs(w) for u, w in zip(active, way) if w), default=0.0)
            step = up if rng.random() * (up + down) < down else -down
            for u, w in zip(active, way):
                u[0] += step * w
                if u[0] < _EDGE:
                    u[0] = 0.0
                elif u[0] > 1 - _EDGE:
                    u[0] = 1.0
            active = [u for u in active if 0 < u[0] < 1]


def close_gap(taken: np.ndarray, sizes: np.ndarray, gap: float) -> None:
    """Exchange documents until those taken have ``gap`` more words, or no exchange of one for another comes closer."""
    while abs(gap) >= 1:
        # A document of size 0 at the front of each side stands for none.
        out, into = np.flatnonzero(taken), np.flatnonzero(~taken)
        into = into[np.argsort(sizes[into], kind="stable")]
        less, more = np.append(0.0, sizes[out]), np.append(0.0, sizes[into])
        above = np.minimum(np.searchsorted(more, less + gap), len(more) - 1)
        choices = np.stack([above, np.maximum(above - 1, 0)])
        left = gap - (more[choices] - less)
        side, i = np.unravel_index(np.argmin(np.abs(left)), left.shape)
        if abs(left[side, i]) >= abs(gap):
            return
        gap, j = left[side, i], choices[side, i]
        if i:
            taken[out[i - 1]] = False
        if j:
            taken[into[j - 1]] = True


def balanced_draw(probabilities: Sequence[float], sizes: Sequence[float], seed: int, land: bool) -> list[float]:
    """Probabilities after the flight; with ``land`` all are 0 or 1.

    Landing gives up the number of documents first and keeps the words, largest document first,
    using ``RESERVE`` small documents that were left out of the flight; the last one undecided
    is rounded. Exchanges of single documents then close the gap that this leaves, which matters where a
    source has few of them.
    """
    units = [[float(p), float(s)] for p, s in zip(probabilities, sizes)]
    rng = random.Random(seed)
    if not land:
        _flight(units, rng, True)
        return [u[0] for u in units]
    by_size = sorted(range(len(units)), key=lambda i: (units[i][1], i))
    some = [i for i in by_size if units[i][1] > 0]
    spare = set(some[:RESERVE])
    _flight([u for i, u in enumerate(units) if i not in spare], rng, True)
    _flight([units[i] for i in reversed(by_size)], rng, False)
    drawn = np.array([u[0] >= 0.5 for u in units], bool)
    # Documents that were certain to be taken or left stay so.
    open_ones = np.array([i for i, p in enumerate(probabilities) if _EDGE < p < 1 - _EDGE and sizes[i] > 0], int)
    taken, open_sizes = drawn[open_ones], np.asarray(sizes, float)[open_ones]
    close_gap(taken, open_sizes, float(np.asarray(probabilities, float)[open_ones] @ open_sizes - open_sizes[taken].sum()))
    drawn[open_ones] = taken
    return drawn.astype(float).tolist()


def _seed(*parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), digest_size=8).digest(), "big")


def _drawn(units: DataFrame, level: int, land: bool = False) -> DataFrame:
    """Move the chances of each (source, block) on its own, in an order set by the documents."""
    def draw(key: tuple, rows: pa.Table) -> pa.Table:
        sizes, ties = (rows[c].to_numpy() for c in ("size", "tie"))
        rows = rows.take(np.lexsort((sizes, ties)))
        moved = balanced_draw(rows["chance"].to_pylist(), rows["size"].to_pylist(), _seed(level, *(k.as_py() for k in key)), land)
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(moved, pa.float64()))

    return units.groupBy("source", "block").applyInArrow(draw, units.schema)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most_copies: int = MOST_COPIES, block_rows: int = BLOCK_ROWS, row_name: str | None = None) -> DataFrame:
    """How often each document is taken: ``doc_id, size, source, source_size, target, copies``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. The size of a text
    is its number of words, 0 for null and white space; such documents are never taken. No
    document is taken more than ``most_copies`` times. Draws depend on the documents alone, so
    that reruns agree. Repeated rows are drawn each on its own, and may get different answers; a column
    ``row_name`` that tells them apart comes back as ``row``.
    """
    carried = [F.col(row_name).alias("row")] if row_name else []
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    base = materialize(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("tie"), *carried), "sizes")
    totals = materialize(base.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")), "sources")
    targets = source_targets(totals.select("source", "source_size"), weights, total_share, most_copies)
    rates = (targets.join(totals.select(F.col("source").alias("_s"), "documents"), F.col("source").eqNullSafe(F.col("_s")))
             .select("_s", "source_size", "target", F.ceil(F.col("documents") / block_rows).alias("blocks"),
                     F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")))
    whole = F.floor(F.col("rate") + _EDGE)
    units = (base.join(rates, F.col("source").eqNullSafe(F.col("_s")))
             .withColumn("whole", F.when(F.col("size") > 0, whole).otherwise(0))
             .withColumn("chance", F.when(F.col("size") > 0, F.greatest(F.col("rate") - whole, F.lit(0.0))).otherwise(0.0))
             .withColumn("block", F.pmod(F.xxhash64("tie"), F.col("blocks")))
             .drop("_s", "blocks", "rate"))
    # Block 0 of each source waits for the landing, which needs documents to choose from.
    waiting, moving = units.where("block = 0"), units.where("block > 0")
    blocks = totals.agg(F.ceil(F.max("documents") / block_rows)).collect()[0][0] or 0
    undecided, decided, level = F.col("chance").between(_EDGE, 1 - _EDGE), [], 0
    while blocks > 1:
        moved = materialize(_drawn(moving, level), "drawn")
        decided.append(moved.where(~undecided))
        level, blocks = level + 1, 2 * blocks // block_rows  # a block leaves two documents at most
        moving = moved.where(undecided).withColumn("block", F.pmod(F.xxhash64("tie", F.lit(level)), F.lit(max(1, blocks))))
    last = waiting.unionByName(moving.withColumn("block", F.lit(0).cast("bigint"))) if level else waiting
    result = _drawn(last, level, land=True)
    for part in decided:
        result = result.unionByName(part)
    return result.select(*["row"] * len(carried), "doc_id", "size", "source", "source_size", "target",
                         (F.col("whole") + F.round("chance")).cast("bigint").alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row dropped, kept or repeated on its own; columns stay."""
    named, name = with_row_names(docs)
    copies = f"{name}_copies"
    taken = mix_sources(named, row_name=name).where("copies > 0").select(F.col("row").alias(name), F.col("copies").cast("int").alias(copies))
    columns = [F.col("`" + column.replace("`", "``") + "`") for column in docs.columns]
    return named.join(taken, name).select(*columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copies)).select(*columns)


def mixed_document_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words the mix takes from every document, beside its source's size and target."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
