"""Packing tokenised documents into training sequences of fixed length.

Which document goes where matters less than how many there are of each length, and there are at
most as many lengths as a sequence has tokens. So the plan is made from counts: pieces above a
third of a sequence are matched greedily, two at most in a sequence, and smaller ones then fill
the tightest gap that holds them. Pieces are numbered within their length, and find their place
in the plan by that number.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bulkframe.session import materialize

SEQUENCE_TOKENS = 1024
END_ID = 2
ROWS_PER_CHUNK = 20_000
LONG_SPACE = 500_000
# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE file whose ids follow the order of its merges.

    Such a file writes each byte as one printable character: printable ones as themselves, the
    others as the characters from code 256 on. Special tokens are left out.
    """
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    special = {t["content"] for t in content.get("added_tokens", [])}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[str], list[int]]:
    """A function that gives a text the ids that ``tokenizers`` gives it.

    tiktoken finds the same ids several times as fast, but fails on a run of a million white-space
    characters and is not told the special tokens. So texts with very long runs or with a special
    token's name go to ``tokenizers``.
    """
    exact, fast = Tokenizer.from_file(path), load_tokenizer(path)
    special = [t.content for t in exact.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        long_space = len(text) >= LONG_SPACE and any(m.end() - m.start() >= LONG_SPACE for m in re.finditer(r"\s+", text))
        if long_space or any(name in text for name in special):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def piece_lengths(n_ids: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full ones after a first one that may be shorter."""
    first = (n_ids - 1) % capacity + 1
    return [first] + [capacity] * ((n_ids - first) // capacity)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: documents as ids, cut where they exceed a sequence."""
    @F.pandas_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(texts: pd.Series) -> pd.Series:
        encode = text_encoder(tokenizer)

        def cut(text: str | None) -> list[dict]:
            ids = np.array([*encode(text or ""), END_ID], "<u4")
            found, start = [], 0
            for length in piece_lengths(len(ids), capacity):
                found.append({"start": start, "length": length, "ids_crc32": zlib.crc32(ids[start:start + length].tobytes())})
                start += length
            return found

        return texts.map(cut, na_action=None)

    return (docs.select("doc_id", F.posexplode(pieces(F.coalesce("text", F.lit("")))).alias("piece", "at"))
            .select("doc_id", "piece", "at.*"))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts`` pieces of each length; rows are runs of pieces that are placed alike.

    A run ``(length, first, end, sequence, per_sequence, offset)`` puts the pieces numbered from
    ``first`` to ``end - 1`` of that length into sequences from ``sequence`` on, ``per_sequence``
    side by side from ``offset``. Sequences with the same content are handled as one group.
    """
    left = {k: n for k, n in counts.items() if n}
    used, runs, sequences = dict.fromkeys(left, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: [(first sequence, how many)]

    def put(length: int, sequence: int, pieces: int, per_sequence: int, offset: int) -> None:
        runs.append((length, used[length], used[length] + pieces, sequence, per_sequence, offset))
        used[length] += pieces
        left[length] -= pieces
        if not left[length]:
            del left[length]

    while large := max((k for k in left if 3 * k > capacity), default=0):
        mate = max((k for k in left if 3 * k > capacity and k <= capacity - large and (k != large or left[k] > 1)), default=0)
        if mate == large:
            many = left[large] // 2
            put(large, sequences, 2 * many, 2, 0)
        else:
            many = min(left[large], left[mate]) if mate else left[large]
            put(large, sequences, many, 1, 0)
            if mate:
                put(mate, sequences, many, 1, large)
        gaps.setdefault(capacity - large - mate, []).append((sequences, many))
        sequences += many
    for small in sorted(left, reverse=True):
        while small in left:
            gap = min((g for g in gaps if g >= small), default=None)
            if gap is None:
                gap, many = capacity, -(-left[small] // (capacity // small))
                gaps[gap] = [(sequences, many)]
                sequences += many
            first, many = gaps[gap].pop()
            each = min(gap // small, left[small])
            filled = min(many, left[small] // each)
            put(small, first, filled * each, each, capacity - gap)
            for rest, at, n in ((gap, first + filled, many - filled), (gap - each * small, first, filled)):
                if n:
                    gaps.setdefault(rest, []).append((at, n))
            if not gaps[gap]:
                del gaps[gap]
    return runs


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, one row for each piece.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty and
    is packed as its end token. Only documents longer than ``capacity`` tokens are cut. Repeated
    rows are packed once each. An empty table gives an empty result. The plan has a few rows for
    each length, whatever the number of documents, and is broadcast.
    """
    spark = docs.sparkSession
    pieces = materialize(tokenized_pieces(docs, tokenizer or default_tokenizer(), capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_sequences(counts, capacity) or [(0,) * 6],
                                 "of bigint, first bigint, end bigint, sequence bigint, per_sequence bigint, at bigint")
    # Pieces of one length are numbered in chunks, so that a frequent length is spread over tasks.
    chunks = max(256, sum(counts.values()) // ROWS_PER_CHUNK)
    chunked = pieces.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(chunks)))
    before = (chunked.groupBy(F.col("length").alias("_length"), F.col("chunk").alias("_chunk")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("_length").orderBy("_chunk")) - F.col("n")).drop("n"))
    within = F.row_number().over(Window.partitionBy("length", "chunk").orderBy("doc_id", "piece")) - 1
    numbered = (chunked.withColumn("within", within)
                .join(before, (F.col("length") == F.col("_length")) & (F.col("chunk") == F.col("_chunk")))
                .withColumn("number", F.col("before") + F.col("within")))
    place = F.col("number") - F.col("first")
    return (numbered.join(F.broadcast(plan), (F.col("length") == F.col("of")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("at") + place % F.col("per_sequence") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
