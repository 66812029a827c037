"""Ring shards: equal sizes, gapless slots and little movement when a shard is added."""

from __future__ import annotations

import zlib
from collections import defaultdict

from bulkframe.llm.ring_shards import place_cells, shard_documents

from .rows import ODD_TEXTS, documents, with_clashing_names


def check(rows, got, shards):
    assert sorted(((r.doc_id, r["size"], r.text_crc32) for r in got), key=repr) == sorted(
        ((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows), key=repr)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(0 <= s < shards and sorted(v) == list(range(len(v))) for s, v in slots.items())


def test_sizes_are_near_equal(spark):
    rows = [(i, "x" * (i * 31 % 500)) for i in range(8000)]
    got = shard_documents(documents(spark, rows), 16).collect()
    check(rows, got, 16)
    sizes = defaultdict(int)
    for r in got:
        sizes[r.shard] += r["size"]
    mean = sum(sizes.values()) / 16
    assert len(sizes) == 16 and all(abs(s - mean) < 0.03 * mean for s in sizes.values())


def test_odd_rows_and_one_very_frequent_id(spark):
    check(ODD_TEXTS, shard_documents(with_clashing_names(documents(spark, ODD_TEXTS)), 4).collect(), 4)
    rows = [(7 if i % 2 else i, "some text") for i in range(4000)]
    got = shard_documents(documents(spark, rows).repartition(40), 4).collect()
    check(rows, got, 4)
    counts = [sum(r.shard == s for r in got) for s in range(4)]
    assert max(counts) < 1.2 * min(counts)
    assert shard_documents(documents(spark, [])).count() == 0


def test_one_more_shard_moves_few_cells():
    cells = [(c, 100 + c * 7919 % 50) for c in range(0, 65536, 8)]
    before, after = place_cells(cells, 16), place_cells(cells, 17)
    assert sum(a != b for a, b in zip(before, after)) < 0.3 * len(cells)
