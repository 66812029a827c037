"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors become integers, so that scores (inner products with an anchor) are exact and ties are real.
Rows are packed once into shards, each with a list of its rows for every dimension, sorted by that
component. An anchor is searched by Fagin's threshold algorithm: it reads all lists in step, from the
end that its own component's sign favours, scores each row it meets for the first time, and stops
when no unread row could score enough. That is when the threshold, the score of a row made of the
values read last, falls strictly below the k-th best score of every window of scores it looks in.

Anchors come in blocks of bounded size, and each block is searched in shares that grow from one shard to
most of the table. The k-th best score of a window so far is the bar for the next share, whose tasks
return only what passes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkframe.session import materialize

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
LOWEST, HIGHEST = 50, 95
SHARD_ROWS = 4096
ANCHOR_ROWS = 16384
SHARE_GROWTH = 8
FIRST_DEPTH = 16
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _exact_type(*matrices: np.ndarray) -> type:
    """The fastest number type in which all inner products of the matrices' rows are exact."""
    largest = np.prod([np.sqrt((m.astype(float) ** 2).sum(axis=1).max(initial=0)) + 1 for m in matrices])
    return np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64


@dataclass
class Shard:
    """Rows and, for each dimension, their order by that component."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lists: np.ndarray


@dataclass
class Anchors:
    """Anchors with the score windows to search for each: a row per anchor, a column per window.

    ``bar_score`` and ``bar_id`` are the last of the ``results`` best rows known of a window.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    bar_score: np.ndarray
    bar_id: np.ndarray
    same_label: bool
    results: int


def search_shard(shard: Shard, anchors: Anchors) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(anchor, window, ids, scores)``: the shard's best rows in each window that pass its bar."""
    width = max(shard.vectors.shape[1], anchors.vectors.shape[1])
    rows, asked = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (shard.vectors, anchors.vectors))
    number = _exact_type(rows, asked)
    lists = np.vstack([shard.lists, np.tile(np.arange(len(rows), dtype=shard.lists.dtype), (width - len(shard.lists), 1))])
    ordered = np.take_along_axis(rows.T, lists.astype(np.int64), axis=1)
    rows, asked_exact = rows.astype(number), asked.astype(number)
    for i in range(len(asked)):
        up, down = np.flatnonzero(asked[i] > 0), np.flatnonzero(asked[i] < 0)
        allowed = ((shard.labels == anchors.labels[i]) == anchors.same_label) & (shard.ids != anchors.ids[i])
        open_windows = np.flatnonzero(anchors.low[i] <= anchors.high[i])
        found = {int(w): (np.array([anchors.bar_score[i, w]]), np.array([anchors.bar_id[i, w]])) for w in open_windows}
        bars = {w: (int(anchors.bar_score[i, w]), int(anchors.bar_id[i, w])) for w in found}
        unread, read, depth = allowed.copy(), 0, FIRST_DEPTH
        while bars and read < len(rows):
            depth = min(depth, len(rows))
            met = np.zeros(len(rows), bool)
            met[lists[down, read:depth]] = True
            met[lists[up, len(rows) - depth:len(rows) - read]] = True
            if not len(up) and not len(down):
                met[:], depth = True, len(rows)
            new = np.flatnonzero(met & unread)
            unread[new] = False
            scores = (rows[new] @ asked_exact[i]).astype(np.int64)
            threshold = int(asked[i, down] @ ordered[down, depth - 1]) + int(asked[i, up] @ ordered[up, len(rows) - depth])
            for w, (bar, bar_id) in list(bars.items()):
                hits = np.flatnonzero((scores >= max(bar, anchors.low[i, w])) & (scores <= anchors.high[i, w]))
                hits = hits[(scores[hits] > bar) | (shard.ids[new[hits]] < bar_id)]
                if len(hits):
                    best, ids = np.append(found[w][0], scores[hits]), np.append(found[w][1], shard.ids[new[hits]])
                    # The bar stands last until it is beaten by as many rows as are wanted.
                    first = np.lexsort((ids, -best))[:anchors.results + 1]
                    found[w] = best[first], ids[first]
                    if len(first) > anchors.results:
                        bar, bar_id = int(best[first[anchors.results - 1]]), int(ids[first[anchors.results - 1]])
                        bars[w] = bar, bar_id
                if threshold < max(bar, int(anchors.low[i, w])):
                    del bars[w]
            read, depth = depth, depth * 2
        for w, (best, ids) in found.items():
            own = ~((best == anchors.bar_score[i, w]) & (ids == anchors.bar_id[i, w]))
            if own.any():
                yield i, w, ids[own][:anchors.results], best[own][:anchors.results]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a task's rows into shards, one row for each."""
    read = list(batches)
    table = pa.Table.from_batches(read) if read else ()
    for low in range(0, len(table), SHARD_ROWS):
        rows = table.slice(low, SHARD_ROWS).combine_chunks()
        vectors = _matrix(rows["vector"].chunk(0))
        lists = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T.astype(np.uint16))
        packed = [rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors, lists]
        yield pa.record_batch([rows["part"].chunk(0)[:1], *(pa.array([values.tobytes()]) for values in packed)],
                              ["part", "ids", "labels", "vectors", "lists"])


def _unpacked(row) -> Shard:
    ids = np.frombuffer(row.ids, np.int64)
    return Shard(ids, np.frombuffer(row.labels, np.int64), np.frombuffer(row.vectors, np.int64).reshape(len(ids), -1),
                 np.frombuffer(row.lists, np.uint16).reshape(-1, len(ids)))


def _shares(shards: DataFrame, parts: int) -> list[DataFrame]:
    """The packed parts, dealt into a first share of one part and others that are several times as large."""
    edges = [0, 1]
    while edges[-1] < parts:
        edges.append(edges[-1] * SHARE_GROWTH)
    return [shards.where((F.col("part") >= low) & (F.col("part") < high)) for low, high in zip(edges, edges[1:])]


def _search(shares: list[DataFrame], anchors: Anchors) -> pd.DataFrame:
    """The best rows of every window, best first, as ``anchor, window, vec_id, score``; anchors are numbered."""
    best = pd.DataFrame({name: np.array([], np.int64) for name in ("anchor", "window", "vec_id", "score")})
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id"))
    for share in shares:
        shared = share.sparkSession.sparkContext.broadcast(anchors)

        def searched(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    found = [(np.full(len(ids), i), np.full(len(ids), w), ids, scores) for i, w, ids, scores in search_shard(_unpacked(row), shared.value)]
                    if found:
                        yield pd.DataFrame(dict(zip(best.columns, map(np.concatenate, zip(*found)))))

        passed = share.mapInPandas(searched, "anchor bigint, window bigint, vec_id bigint, score bigint")
        passed = passed.withColumn("rank", rank).where(F.col("rank") <= anchors.results).drop("rank").toArrow().to_pandas()
        best = pd.concat([best, passed]).sort_values(["anchor", "window", "score", "vec_id"], ascending=[True, True, False, True])
        place = best.groupby(["anchor", "window"]).cumcount()
        last, best = best[place == anchors.results - 1], best[place < anchors.results]
        anchors.bar_score[last["anchor"], last["window"]] = last["score"]
        anchors.bar_id[last["anchor"], last["window"]] = last["vec_id"]
    return best


def _windows(ids, labels, vectors, low, high, same_label: bool, results: int) -> Anchors:
    return Anchors(ids, labels, vectors, low, high, np.full(low.shape, _LEAST), np.full(low.shape, _MOST), same_label, results)


def _mined(shares: list[DataFrame], asked: pa.Table, positives: int, negatives: int, lowest: int, highest: int) -> pa.Table:
    """Results of one block of anchors."""
    own = asked["vec_id"].to_numpy(), asked["label"].to_numpy(), _matrix(asked["vector"].combine_chunks())
    anywhere = np.full((len(asked), 1), _LEAST), np.full((len(asked), 1), _MOST)
    near = _search(shares, _windows(*own, *anywhere, True, positives))
    near["window"] = near.groupby("anchor").cumcount()
    low, high = np.ones((len(asked), positives), np.int64), np.zeros((len(asked), positives), np.int64)
    low[near["anchor"], near["window"]] = -(-lowest * near["score"] // 100)
    high[near["anchor"], near["window"]] = highest * near["score"] // 100
    far = _search(shares, _windows(*own, low, high, False, negatives))
    far["rank"] = far.groupby(["anchor", "window"]).cumcount() + 1
    pairs = near.merge(far, on=["anchor", "window"], suffixes=("_near", "_far"))
    return pa.table({"anchor_id": own[0][pairs["anchor"]], "positive_id": pairs["vec_id_near"], "rank": pairs["rank"].astype("int32"),
                     "negative_id": pairs["vec_id_far"], "positive_score": pairs["score_near"], "negative_score": pairs["score_far"]})


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` says which rows to mine for. The
    positives of an anchor are its ``positives`` best-scoring other rows of the same label. Each gets the
    ``negatives`` best rows of other labels that score from ``lowest`` to ``highest`` percent of it, or all
    if there are fewer. Scores are inner products of components multiplied by 256 and rounded down, and
    must fit in 64 bits; equal scores are ranked by id.

    Rows without id, label or vector and vectors with a null or non-finite component take no part. Of rows that
    share an id one counts. Where vectors differ in length, missing components are zeros. Other columns are ignored.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    row = F.struct(F.col("label").cast("bigint").alias("label"),
                   F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"), anchors.alias("asked"))
    clean = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
             .groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.max(row).alias("row")).select("vec_id", "row.*"))
    clean = materialize(clean, "vectors")
    parts = max(spark.sparkContext.defaultParallelism, -(-clean.count() // (4 * SHARD_ROWS)))
    shards = materialize(clean.repartition(parts).select(F.spark_partition_id().alias("part"), "vec_id", "label", "vector")
                         .mapInArrow(_packed, "part int, ids binary, labels binary, vectors binary, lists binary"), "vector-shards")
    asked = clean.where("asked").select("vec_id", "label", "vector")
    blocks = 1 + asked.count() // ANCHOR_ROWS
    mined = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if len(own):
            found = _mined(_shares(shards, parts), own, positives, negatives, lowest, highest)
            mined = mined.union(materialize(spark.createDataFrame(found), "hard-negatives"))
    return mined
