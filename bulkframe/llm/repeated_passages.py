"""Repeated passages: bytes that an earlier document already has, in runs of 50 or more.

Texts are parsed at triggers, places where a rolling hash is the smallest nearby. Triggers depend
only on the bytes around them, so equal passages are parsed alike, and every string of 50 bytes
holds one. The text around a trigger is a phrase. Phrases whose trigger occurs in one document
alone can't repeat and are left out; the others form a dictionary, and sorting the dictionary's
suffixes to a depth of 50 bytes brings every repeated string together. The parse then leads from
the dictionary back to the places in each document.

Triggers and phrases travel as packed arrays, one for each bucket of trigger hashes and batch of
documents, since there are far too many for a row each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.session import materialize

DEPTH = 50
GRAM = 32
REACH = DEPTH - GRAM
BYTES_PER_BUCKET = 512 << 20
LEAST_BUCKETS = 96
NO_ID = np.iinfo(np.int64).max
_PARSE = "batch bigint, bucket int, docs binary, ids binary, keys binary"


def _mixed(low: np.ndarray, high: np.ndarray, factor: int) -> np.ndarray:
    mixed = low * np.uint64(factor) + high
    return mixed ^ (mixed >> np.uint64(29))


def triggers(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the 32-byte strings that are smallest in some 50 bytes of ``text``."""
    if len(text) < DEPTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift in (1, 2, 4, 8, 16):
        hashes = _mixed(hashes[:-shift], hashes[shift:], 0xD6E8FEB86659FD93 + 2 * shift)
    least = hashes
    for shift in (1, 2, 4, 8, REACH + 1 - 16):
        least = np.minimum(least[:-shift], least[shift:])
    # A hash is the smallest somewhere if it equals the largest minimum of the windows over it.
    most = np.concatenate((np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)))
    for shift in (1, 2, 4, 8, REACH + 1 - 16):
        most = np.maximum(most[:-shift], most[shift:])
    at = np.flatnonzero(hashes == most)
    return at, hashes[at]


def _packed(arrays: dict[str, np.ndarray], bucket: np.ndarray, buckets: int, docs: np.ndarray, ids: np.ndarray,
            keys: np.ndarray, batch: int) -> pd.DataFrame:
    """A row for each bucket with its part of every array, in document order."""
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    sorted_arrays = {k: a[order] for k, a in arrays.items()}
    docs, pack, rows = docs[order].astype(np.uint32), zstandard.ZstdCompressor(1).compress, []
    for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
        if i < j:
            own, at = np.unique(docs[i:j], return_inverse=True)
            rows.append({"batch": batch, "bucket": b, "docs": pack(np.diff(docs[i:j], prepend=0).astype(np.uint32).tobytes()),
                         "ids": pack(np.diff(ids[own], prepend=0).tobytes()), "keys": None}
                        | {k: pack(np.ascontiguousarray(a[i:j]).tobytes()) for k, a in sorted_arrays.items()})
    rows.append({"batch": batch, "bucket": -1 - batch % buckets, "keys": pack(np.column_stack((ids, keys)).tobytes())})
    return pd.DataFrame(rows, columns=["batch", "bucket", "docs", "ids", "keys", *arrays])


def _read(blob: bytes, kind: str = "u1", width: int = 0) -> np.ndarray:
    values = np.frombuffer(zstandard.decompress(blob), kind)
    return values.reshape(-1, width) if width else values


def _owners(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Number in the batch and id of the document that each entry of a packed row belongs to."""
    docs = np.cumsum(_read(row["docs"], "u4"), dtype=np.int64)
    first = np.diff(docs, prepend=-1) > 0
    return docs, np.cumsum(_read(row["ids"], "i8"))[np.cumsum(first) - 1]


def _parsed(find: Callable[[pd.DataFrame], tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]], buckets: int):
    """A step over batches of documents. ``find`` gives arrays, trigger hashes and document numbers."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, batch in enumerate(batches):
            arrays, hashes, docs = find(batch)
            ids = np.array([NO_ID if pd.isna(i) else int(i) for i in batch["doc_id"]], np.int64)
            yield _packed(arrays, (hashes >> np.uint64(32)) % np.uint64(buckets), buckets, docs, ids,
                          batch["text_key"].to_numpy(np.int64), TaskContext.get().partitionId() << 32 | number)

    return parse


def _trigger_hashes(batch: pd.DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    found = [triggers(t)[1] for t in batch["text"]]
    hashes = np.concatenate(found) if found else np.empty(0, np.uint64)
    return {"hashes": hashes.astype(np.uint32)}, hashes, np.repeat(np.arange(len(found)), [len(h) for h in found])


def _shared_triggers(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket: which triggers occur in documents with different ids."""
    owners = [_owners(r)[1] for _, r in rows.iterrows()]
    hashes, ids = np.concatenate([_read(b, "u4") for b in rows["hashes"]]), np.concatenate(owners)
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.diff(hashes[order].astype(np.int64), prepend=-1))
    several = np.minimum.reduceat(ids[order], starts) < np.maximum.reduceat(ids[order], starts)
    shared = np.empty(len(order), bool)
    shared[order] = np.repeat(several, np.diff(np.append(starts, len(order))))
    parts = np.split(shared, np.cumsum([len(o) for o in owners])[:-1])
    return rows[["batch", "bucket", "docs", "ids", "keys"]].assign(found=[zstandard.compress(np.packbits(p).tobytes(), 1) for p in parts])


def _by_document(rows: pd.DataFrame, take: Callable[[pd.DataFrame], tuple[np.ndarray, list[np.ndarray]]]) -> pd.DataFrame:
    """Of one batch: what ``take`` finds, as a row for each document with its part of every array."""
    keys = _read(next(k for k in rows["keys"] if k is not None), "i8", 2)
    packed = rows[rows["bucket"] >= 0].sort_values("bucket")
    if packed.empty:
        return pd.DataFrame({"id": [], "key": [], "a": [], "b": []})
    docs, arrays = take(packed)
    cuts = np.searchsorted(docs, np.arange(len(keys) + 1))
    own = [d for d in range(len(keys)) if cuts[d] < cuts[d + 1]]
    split = [[a[cuts[d]:cuts[d + 1]].tobytes() for d in own] for a in arrays]
    return pd.DataFrame({"id": keys[own, 0], "key": keys[own, 1], "a": split[0], "b": split[-1]})


def _marks(packed: pd.DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    docs = [_owners(r)[0] for _, r in packed.iterrows()]
    marks = np.concatenate([np.unpackbits(_read(b), count=len(d)) for b, d in zip(packed["found"], docs)])
    docs = np.concatenate(docs)
    order = np.argsort(docs, kind="stable")
    return docs[order], [marks[order]]


def _phrases(buckets: int):
    def find(batch: pd.DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Phrases around the marked triggers. ``room`` says how far they reach to either side."""
        phrases, places, rooms, hashes, counts = [], [], [], [], []
        for text, marks in zip(batch["text"], batch["a"]):
            at = np.empty(0, np.int64)
            if marks is not None and any(marks):
                at, found = triggers(text)
                order = np.argsort((found >> np.uint64(32)) % np.uint64(buckets), kind="stable")
                marked = np.sort(order[np.frombuffer(marks, bool)])
                at = at[marked]
                padded = np.frombuffer(b"\0" * REACH + text + b"\0" * REACH, np.uint8)
                phrases.append(np.lib.stride_tricks.sliding_window_view(padded, DEPTH + REACH)[at])
                places.append(at)
                rooms.append(np.column_stack((np.minimum(at, REACH), np.minimum(len(text) - GRAM - at, REACH))))
                hashes.append(found[marked])
            counts.append(len(at))
        return ({"phrases": np.concatenate(phrases) if phrases else np.empty((0, DEPTH + REACH), np.uint8),
                 "places": np.concatenate(places or [np.empty(0)]).astype(np.uint32),
                 "rooms": np.concatenate(rooms or [np.empty((0, 2))]).astype(np.uint8)},
                np.concatenate(hashes or [np.empty(0)]).astype(np.uint64), np.repeat(np.arange(len(counts)), counts))

    return find


def _string_hash(strings: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    wide[:, :strings.shape[1]] = strings
    hashes = np.zeros(len(strings), np.uint64)
    for word in wide.view(np.uint64).T:
        hashes = _mixed(hashes ^ word, hashes >> np.uint64(32), 0x9E3779B97F4A7C15)
    return hashes


def repeated_suffixes(phrases: np.ndarray, rooms: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Bit ``o`` says that the 50 bytes from ``o`` before a phrase's trigger are in a smaller id's phrase too."""
    # The dictionary: distinct phrases with the smallest id of each, smallest ids first.
    whole = np.column_stack((phrases, rooms))
    order = np.lexsort((ids, _string_hash(whole)))
    new = np.ones(len(order), bool)
    new[1:] = (whole[order[1:]] != whole[order[:-1]]).any(axis=1)
    entry = np.empty(len(order), np.int64)
    entry[order] = np.cumsum(new) - 1
    first = order[new]
    by_id = np.argsort(ids[first], kind="stable")
    found = np.zeros(len(ids), np.uint32)
    for o in range(REACH + 1):
        fits = by_id[(rooms[first[by_id], 0] >= o) & (rooms[first[by_id], 1] >= REACH - o)]
        if not len(fits):
            continue
        suffixes = phrases[first[fits], REACH - o:REACH - o + DEPTH]
        hashes = _string_hash(suffixes)
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.concatenate(([True], hashes[order[1:]] != hashes[order[:-1]])))
        head = np.repeat(order[starts], np.diff(np.append(starts, len(order))))
        same = (suffixes[order] == suffixes[head]).all(axis=1)
        least = np.full(len(first), NO_ID)
        least[fits[order[same]]] = ids[first[fits[head[same]]]]
        found |= (least[entry] < ids).astype(np.uint32) << np.uint32(o)
    return found


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    owners = [_owners(r)[1] for _, r in rows.iterrows()]
    found = repeated_suffixes(np.concatenate([_read(b, "u1", DEPTH + REACH) for b in rows["phrases"]]),
                              np.concatenate([_read(b, "u1", 2) for b in rows["rooms"]]), np.concatenate(owners))
    parts = np.split(found, np.cumsum([len(o) for o in owners])[:-1])
    return rows[["batch", "bucket", "docs", "ids", "keys", "places"]].assign(found=[zstandard.compress(p.tobytes(), 1) for p in parts])


def _spans(packed: pd.DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    """Merged spans of repeated bytes, by document."""
    docs = np.concatenate([_owners(r)[0] for _, r in packed.iterrows()])
    places = np.concatenate([_read(b, "u4") for b in packed["places"]]).astype(np.int64)
    found = np.concatenate([_read(b, "u4") for b in packed["found"]])
    ends_of_runs = found & ~((found << np.uint32(1)) & (found >> np.uint32(1)))  # what lies between is covered by them
    starts = np.concatenate([(docs << 32 | places - o)[(ends_of_runs >> np.uint32(o) & np.uint32(1)).astype(bool)] for o in range(REACH + 1)])
    starts = np.unique(starts)
    if not len(starts):
        return starts, [starts.astype(np.int32)] * 2
    new = np.flatnonzero(np.concatenate(([True], np.diff(starts) > DEPTH)))
    ends = starts[np.append(new[1:], len(starts)) - 1] + DEPTH
    return starts[new] >> 32, [(x & 0xFFFFFFFF).astype(np.int32) for x in (starts[new], ends)]


def _through_buckets(rows: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], extra: str,
                     take: Callable[[pd.DataFrame], tuple[np.ndarray, list[np.ndarray]]]) -> DataFrame:
    """Send packed rows to their buckets for ``work``, and what it finds back to the documents."""
    def in_bucket(packed: pd.DataFrame) -> pd.DataFrame:
        if packed["bucket"].iloc[0] < 0:
            return packed.reindex(columns=["batch", "bucket", "docs", "ids", "keys", *extra.split(), "found"])
        return work(packed)[["batch", "bucket", "docs", "ids", "keys", *extra.split(), "found"]]

    columns = "".join(f", {c} binary" for c in [*extra.split(), "found"])
    return (rows.groupBy("bucket").applyInPandas(in_bucket, _PARSE + columns)
            .groupBy("batch").applyInPandas(lambda batch: _by_document(batch, take), "id bigint, key bigint, a binary, b binary")
            .dropDuplicates(["id", "key"]))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text, starts, ends``: each text as bytes, with the spans that repeat.

    A byte repeats if it lies in 50 bytes that also start in a document with a smaller id, on the
    texts as given. ``starts`` and ``ends`` are packed 32-bit numbers, null where nothing repeats.
    A null text counts as empty. A null id counts as the largest, and rows with equal ids don't
    repeat each other. Other columns than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    buckets = max(LEAST_BUCKETS, size // BYTES_PER_BUCKET)

    def beside(found: DataFrame) -> DataFrame:
        same = (F.coalesce("doc_id", F.lit(int(NO_ID))) == F.col("id")) & (F.col("text_key") == F.col("key"))
        return texts.join(found, same, "left")

    hashes = texts.mapInPandas(_parsed(_trigger_hashes, buckets), _PARSE + ", hashes binary")
    marks = materialize(_through_buckets(hashes, _shared_triggers, "", _marks).select("id", "key", "a"), "triggers")
    phrases = beside(marks).mapInPandas(_parsed(_phrases(buckets), buckets), _PARSE + ", phrases binary, places binary, rooms binary")
    spans = _through_buckets(phrases, _repeats, "places", _spans)
    return beside(spans).select("doc_id", "text", F.col("a").alias("starts"), F.col("b").alias("ends"))


def without_spans(text: bytes, starts: bytes | None, ends: bytes | None) -> bytes:
    """The bytes of ``text`` outside the packed spans."""
    if starts is None:
        return text
    cuts = [0, *np.column_stack((np.frombuffer(starts, np.int32), np.frombuffer(ends, np.int32))).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed: counts and a digest."""
    @F.pandas_udf("n_removed bigint, kept_sha256 string")
    def kept(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        left = [without_spans(*x) for x in zip(texts, starts, ends)]
        return pd.DataFrame({"n_removed": [len(t) - len(x) for t, x in zip(texts, left)],
                             "kept_sha256": [hashlib.sha256(x).hexdigest() for x in left]})

    spans = repeated_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return (spans.withColumn("kept", kept("text", "starts", "ends"))
            .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "kept.n_removed",
                    F.coalesce(F.octet_length("starts") / 4, F.lit(0)).cast("bigint").alias("n_spans"), "kept.kept_sha256"))
