"""Exact top-k search by BM25, with block-max pruning in every shard.

Every document is split into words once, and shards of documents are stored as postings. Documents
of a shard lie in blocks of similar texts, and the largest weight that any document of a block gives
a term bounds what the block can score, so blocks that can't reach a query's k-th best score so far
are never scored. Weights use document counts and lengths of the whole corpus, so the best of all
shards, merged, are exactly the best overall.

Queries come in blocks of bounded size, each of which reads the stored shards. Those of a block are
scored together: frequent terms as matrices, rare ones through their postings. Matrices are
multiplied in single precision first, and in double precision where a result can pass.

Documents are searched in shares that grow from a single shard to most of the table. A query's k-th
best result so far is the bar for the next share, whose tasks return only what passes it. So a query
gets a few times k rows from each share, however many tasks there are.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bulkframe.session import materialize

RESULTS = 10
K1, B = 1.2, 0.75
QUERY_BYTES = 32 << 20
SHARD_ROWS = 4096
BLOCK_ROWS = 128
QUERY_ROWS = 256
RARE_ROWS = 16
DENSE_TERMS = 768
TERMS_PER_PART = 1 << 14
SHARE_GROWTH = 8
ROUGH_ERROR = 1e-3
INDEX_SCHEMA = "ids binary, lengths binary, words binary, frequency binary, rows binary, counts binary"
_PUNCTUATION = b".,;:!?\"'()[]{}<>"


def terms_of(text: bytes | None) -> list[bytes]:
    """Words in lower case (A-Z) without punctuation."""
    return (text or b"").lower().translate(None, _PUNCTUATION).split()


@dataclass
class Queries:
    """A block of queries; ``term`` and ``weight`` hold the terms of query ``i`` from ``start[i]`` on."""

    ids: list[int]
    words: bytes
    start: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    mean_length: float = 1.0

    @cached_property
    def numbers(self) -> dict[bytes, int]:
        return {w: i for i, w in enumerate(self.words.split())}


def read_queries(rows: list[tuple[int, bytes | None]]) -> Queries:
    counts = [Counter(terms_of(t)) for _, t in rows]
    numbers: dict[bytes, int] = {}
    term = np.array([numbers.setdefault(w, len(numbers)) for c in counts for w in c], np.int64)
    return Queries([i for i, _ in rows], b" ".join(numbers), np.cumsum([0, *map(len, counts)]), term,
                   np.array([n for c in counts for n in c.values()], float))


def index_shard(ids: np.ndarray, texts: list[bytes]) -> dict[str, bytes]:
    """A shard's postings by word: ``rows`` documents and their ``counts``, ``frequency`` of them for each of ``words``."""
    words = [terms_of(t) for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    found = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum())
    keys, counts = np.unique(found * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
    frequency = np.bincount(keys // max(1, len(texts)), minlength=len(numbers))
    return {"ids": ids.tobytes(), "lengths": lengths.tobytes(), "words": b" ".join(numbers), "frequency": frequency.astype(np.int32).tobytes(),
            "rows": (keys % max(1, len(texts))).astype(np.int32).tobytes(), "counts": counts.astype(np.int32).tobytes()}


def _terms(words: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    """The queries' number of each word, -1 for words that no query has."""
    return np.fromiter(map(numbers.get, words.split(), repeat(-1)), np.int64)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` of each, in one array."""
    return np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())


class TopResults:
    """The best results of each query that pass its bar: highest scores, then smallest ids."""

    def __init__(self, bar_scores: np.ndarray, bar_ids: np.ndarray, results: int):
        self.bar_scores, self.bar_ids = bar_scores[:, None], bar_ids[:, None]
        self.scores = np.repeat(self.bar_scores, results, axis=1)
        self.ids = np.repeat(self.bar_ids, results, axis=1)

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.hstack((self.scores[query], np.where(scores > 0, scores, -np.inf)))
        ids = np.hstack((self.ids[query], np.broadcast_to(ids, (len(query), len(ids)))))
        order = np.lexsort((ids, -scores))[:, :self.scores.shape[1]]
        self.scores[query], self.ids[query] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Query and place of every result; places that still hold the bar are left out."""
        return np.nonzero((self.scores > 0) & ((self.scores != self.bar_scores) | (self.ids != self.bar_ids)))


def search_shard(shard: dict[str, bytes], queries: Queries, top: TopResults) -> None:
    """Add the documents of a shard from :func:`index_shard` to ``top``."""
    ids, lengths = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["lengths"], np.int64)
    term = np.repeat(_terms(shard["words"], queries.numbers), np.frombuffer(shard["frequency"], np.int32))
    asked = term >= 0
    doc, term, count = np.frombuffer(shard["rows"], np.int32)[asked], term[asked], np.frombuffer(shard["counts"], np.int32)[asked]
    impact = count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[doc] / queries.mean_length))
    frequency = np.bincount(term, minlength=len(queries.numbers))
    frequent = np.argsort(-frequency, kind="stable")[:DENSE_TERMS]
    column = np.full(len(frequency), -1)
    column[frequent] = np.arange(len(frequent))
    # Similar documents share a block: those whose strongest very frequent term is the same.
    common = column[term] < 32
    common &= column[term] >= 0
    kind = np.zeros(len(ids), np.int64)
    by_count = np.argsort(impact[common], kind="stable")
    kind[doc[common][by_count]] = column[term[common][by_count]]
    place = np.empty(len(ids), np.int64)
    place[np.argsort(kind, kind="stable")] = np.arange(len(ids))
    doc, ids = place[doc], ids[np.argsort(place)]
    blocks = -(-len(ids) // BLOCK_ROWS)
    dense = np.zeros((len(frequent), blocks * BLOCK_ROWS))
    is_dense = column[term] >= 0
    dense[column[term[is_dense]], doc[is_dense]] = impact[is_dense]
    highest = dense.reshape(len(frequent), blocks, BLOCK_ROWS).max(axis=2)
    rough_dense = dense.astype(np.float32)
    by_term = np.flatnonzero(~is_dense)
    by_term = by_term[np.argsort(term[by_term], kind="stable")]
    first = np.searchsorted(term[by_term], np.arange(len(frequency) + 1))
    rare_doc, rare_impact = doc[by_term], impact[by_term]
    for low in range(0, len(queries.ids), QUERY_ROWS):
        part = np.arange(low, min(low + QUERY_ROWS, len(queries.ids)))
        own = slice(queries.start[low], queries.start[part[-1] + 1])
        query = np.repeat(part - low, np.diff(queries.start[low:part[-1] + 2]))
        wanted, weight = queries.term[own], queries.weight[own]
        matrix = np.zeros((len(part), len(frequent)))
        in_matrix = column[wanted] >= 0
        matrix[query[in_matrix], column[wanted[in_matrix]]] = weight[in_matrix]
        hits = first[wanted + 1] - first[wanted]
        rare = np.empty((len(part), dense.shape[1]))
        # A few queries at a time, so that their postings stay in the processor's cache.
        for few in range(0, len(part), RARE_ROWS):
            to = min(few + RARE_ROWS, len(part))
            its = slice(*np.searchsorted(query, (few, to)))
            posting = _ranges(first[wanted[its]], hits[its])
            rare[few:to] = np.bincount(np.repeat((query[its] - few) * dense.shape[1], hits[its]) + rare_doc[posting],
                                       np.repeat(weight[its], hits[its]) * rare_impact[posting], (to - few) * dense.shape[1]).reshape(to - few, -1)
        rough_matrix = matrix.astype(np.float32)
        bound = matrix @ highest + rare.reshape(len(part), blocks, BLOCK_ROWS).max(axis=2)
        for block in np.argsort(-bound.max(axis=0)):
            # A hair below the last results: their scores are rounded, and sums in another order differ in their last digits.
            bar = top.scores[part, -1] * (1 - 1e-9) - 1e-9
            open_to = np.flatnonzero(bound[:, block] >= bar)
            here = slice(block * BLOCK_ROWS, min((block + 1) * BLOCK_ROWS, len(ids)))
            if len(open_to):
                rough = rough_matrix[open_to] @ rough_dense[:, here] + rare[open_to, here]
                # No summand is negative, so single precision is off by far less than this share of a score.
                open_to = open_to[rough.max(axis=1) >= bar[open_to] * (1 - ROUGH_ERROR)]
                scores = matrix[open_to] @ dense[:, here] + rare[open_to, here]
                reach = (scores >= bar[open_to, None]).any(axis=1)
                top.add(part[open_to[reach]], np.round(scores[reach], 9), ids[here])


def _indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for low in range(0, len(batch), SHARD_ROWS):
            shard = batch.iloc[low:low + SHARD_ROWS]
            yield pd.DataFrame([index_shard(shard["doc_id"].to_numpy(np.int64), shard["text"].tolist())])


def _document_counts(shared: Broadcast):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = shared.value.numbers
        found, documents, words = np.zeros(len(numbers), np.int64), 0, 0
        for batch in batches:
            for shard in batch.itertuples():
                term, lengths = _terms(shard.words, numbers), np.frombuffer(shard.lengths, np.int64)
                found[term[term >= 0]] += np.frombuffer(shard.frequency, np.int32)[term >= 0]
                documents, words = documents + len(lengths), words + int(lengths.sum())
        parts = range(0, len(found), TERMS_PER_PART)
        yield pd.DataFrame({"part": [-1, *range(len(parts))],
                            "counts": [np.array([documents, words]).tobytes(), *(found[i:i + TERMS_PER_PART].tobytes() for i in parts)]})

    return count


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"part": rows["part"][:1], "counts": [np.sum([np.frombuffer(c, np.int64) for c in rows["counts"]], axis=0).tobytes()]})


def _searched(shared: Broadcast, bar: Broadcast, results: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = shared.value
        top = TopResults(*bar.value, results)
        for batch in batches:
            for shard in batch.to_dict("records"):
                search_shard(shard, queries, top)
        query, rank = top.found()
        yield pd.DataFrame({"query_id": np.array(queries.ids, np.int64)[query], "doc_id": top.ids[query, rank], "score": top.scores[query, rank]})

    return search


def _shares(texts: DataFrame) -> list[DataFrame]:
    """Cut the documents at random into a first share of about a shard and others, each several times as large."""
    rows, steps = texts.count(), 0
    while rows > SHARD_ROWS * SHARE_GROWTH ** steps:
        steps += 1
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(SHARE_GROWTH ** steps))
    shares = []
    for step in reversed(range(steps)):
        tasks = -(-rows // (SHARD_ROWS * SHARE_GROWTH ** (steps - step)))
        sample = materialize(texts.where(draw < SHARE_GROWTH ** step).repartition(tasks), "search-share")
        shares.insert(0, texts.where(draw >= SHARE_GROWTH ** step))
        texts = sample
    return [texts, *shares]


def _best(found: DataFrame, results: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= results)


def _bar(best: DataFrame, queries: Queries, results: int) -> tuple[np.ndarray, np.ndarray]:
    """Score and id of each query's last result; queries with fewer results take whatever scores."""
    last = {r["query_id"]: (r["score"], r["doc_id"]) for r in best.where(F.col("rank") == results).collect()}
    scores, ids = zip(*(last.get(i, (-np.inf, np.iinfo(np.int64).max)) for i in queries.ids))
    return np.array(scores), np.array(ids, np.int64)


def search_documents(docs: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """Return ``query_id, rank, doc_id, score``: the ``results`` best documents of each query.

    Both tables have ``doc_id`` and ``text``; other columns are ignored. A query's text is a bag of
    words, repeated words counting as often as they occur. Only documents that share a word with
    the query are results, so a null or empty text finds nothing and is never found. Equal scores
    are ranked by id. Rows without an id are left out; a repeated document can take several
    ranks, and of queries that share an id one is run.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    asked = materialize(queries.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
                        .agg(F.max("text").cast("binary").alias("text")), "queries")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0) // QUERY_BYTES
    nothing = spark.createDataFrame([], "query_id bigint, doc_id bigint, score double")
    answers = _best(nothing, results)
    shares = [materialize(share.mapInPandas(_indexed, INDEX_SCHEMA), "search-index") for share in _shares(texts)]
    index = reduce(DataFrame.union, shares).select("lengths", "words", "frequency")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) == block).collect()
        own = read_queries(sorted((r["doc_id"], bytes(r["text"] or b"")) for r in rows))
        counted = index.mapInPandas(_document_counts(spark.sparkContext.broadcast(own)), "part int, counts binary")
        counts = {r["part"]: np.frombuffer(r["counts"], np.int64) for r in counted.groupBy("part").applyInPandas(_summed, "part int, counts binary").collect()}
        if not len(own.term) or not counts:
            continue
        documents, words = counts.pop(-1)
        frequency = np.concatenate([counts[i] for i in sorted(counts)])
        own.weight *= np.log(1 + (documents - frequency + 0.5) / (frequency + 0.5))[own.term]
        own.mean_length = max(1.0, words / max(1, documents))
        shared, best = spark.sparkContext.broadcast(own), _best(nothing, results)
        for share in shares:
            bar = spark.sparkContext.broadcast(_bar(best, own, results))
            found = share.mapInPandas(_searched(shared, bar, results), nothing.schema)
            best = materialize(_best(best.drop("rank").union(found), results), "search-results")
        answers = answers.union(best)
    return answers.select("query_id", "rank", "doc_id", "score")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches, itself included, of every document whose id is divisible by 50."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return search_documents(docs, docs.where("doc_id % 50 = 0"))
