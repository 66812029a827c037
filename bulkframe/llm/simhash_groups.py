"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints are cut into so few segments that one segment of any two linked fingerprints differs
in at most one bit. Every fingerprint is indexed under each of its segments with one bit wiped
out, so linked fingerprints meet under an equal key and are then compared in full. Equal
fingerprints are one entry of the index, and a key with many similar fingerprints yields a
spanning set of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bulkframe.llm.components import component_roots
from bulkframe.llm.dropping import with_row_names, without_rows
from bulkframe.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words; a shorter text is one run, an empty one has none."""
    tokens = text.lower().split()
    if not tokens:
        return []
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(tokens) - words + 1]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (ends[words - 1:] - 1).tolist())]


def _majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half the hashes. Sums eight bits at once, one in each byte lane."""
    starts = np.arange(0, len(hashes), 255)
    votes = np.zeros(64, np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        votes[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    hashes = shingle_hashes(text or b"", words)
    return _majority_bits(np.array(hashes, np.uint64)) if hashes else 0


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a string column as a signed long with the same bits."""
    @F.pandas_udf("bigint")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return signed(text.cast("binary"))


def _links_under_key(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``prints``, one for each print joined.

    Walks outwards from one print at a time and looks only at prints not yet reached, so a dense
    group costs little more than its size.
    """
    links, rest = [], prints
    while len(rest) > 1:
        root, rest, frontier = rest[0], rest[1:], [rest[0]]
        while frontier and len(rest):
            near = np.bitwise_count(rest ^ frontier.pop()) <= distance
            found, rest = rest[near], rest[~near]
            frontier.extend(found)
            links.extend((root, x) for x in found)
    return links


def _linker(distance: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Batches are sorted by key; the last key of a batch may go on in the next."""
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.int64)

        def flush(keys: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
            found = [x for a, b in zip(starts, ends) if b - a > 1 for x in _links_under_key(prints[a:b], distance)]
            return pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["u", "v"]).drop_duplicates()

        for batch in batches:
            keys = np.concatenate((held_keys, batch["key"].to_numpy()))
            prints = np.concatenate((held, batch["print"].to_numpy()))
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield flush(keys[:whole], prints[:whole])
            held_keys, held = keys[whole:], prints[whole:]
        if len(held_keys):
            yield flush(held_keys, held)

    return link


def wildcard_keys(bits: Column, distance: int) -> Column:
    """Keys of a fingerprint: segment number, wiped bit and the segment without that bit."""
    segments = distance // 2 + 1  # with fewer, each could differ in two bits
    cuts = [64 * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(cuts, cuts[1:]):
        width = high - low
        part = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))
        keys += [part.bitwiseAND(F.lit((1 << width) - 1 - (1 << bit)).cast("bigint")) + F.lit((low + bit) << width).cast("bigint")
                 for bit in range(width)]
    return F.array(*keys)


def _with_components(prints: DataFrame, distance: int) -> DataFrame:
    """Add ``component_id``, and ``root`` that tells components apart, to written rows of ``doc_id`` and ``print``; other columns stay."""
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    keyed = distinct.select("print", F.explode(wildcard_keys(F.col("print"), distance)).alias("key"))
    links = (keyed.repartition("key").sortWithinPartitions("key", "print")
             .mapInPandas(_linker(distance), "u bigint, v bigint"))
    roots = component_roots(links)
    placed = (distinct.join(roots, distinct["print"] == roots["node"], "left")
              .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    answers = placed.join(smallest, "root").select("print", "root", "component_id")
    return prints.join(answers, "print")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Return ``doc_id, print, component_id`` for every row of ``docs``.

    ``print`` holds the fingerprint's bits; ``component_id`` is the smallest id reachable over
    fingerprints that differ in at most ``distance`` bits (2 to 6). A null text counts as empty;
    texts without words have fingerprint 0 and are linked like any other. Null ids get an answer,
    and are never a component's id while another id is there. Repeated rows repeat in the result.
    Other columns are ignored. Fingerprints are written once, since several steps read them.
    """
    if not 2 <= distance <= 6:
        raise ValueError("distance must be from 2 to 6")
    prints = materialize(docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                                     fingerprint(F.col(text_col), words).alias("print")), "fingerprints")
    return _with_components(prints, distance).select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest id; columns stay.

    Rows without an id stay only where their group has no other, and of rows that share the id one stays.
    """
    named, name = with_row_names(docs)
    prints = materialize(named.select(F.col(id_col).cast("bigint").alias("doc_id"), fingerprint(F.col(text_col), SHINGLE_WORDS).alias("print"),
                                      F.col(name).alias("row")), "fingerprints")
    grouped = materialize(_with_components(prints, MAX_DISTANCE).select("root", "row", "doc_id"), "near-copies")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    chosen = grouped.groupBy("root").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("root", "first.row")
    behind = grouped.join(chosen.withColumnRenamed("row", "chosen"), "root").where("row <> chosen").select("row")
    return without_rows(named, name, behind)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
