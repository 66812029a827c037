"""Mixes: targets against a plain loop, totals near targets, and equal reruns."""

from __future__ import annotations

import pytest

from bulkframe.llm.source_mix import balanced_draw, mix_sources, mixed_documents

from .rows import ODD_TEXTS, documents, with_clashing_names


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = {}, share * sum(sizes.values())
    while True:
        free = {s: weight[s] for s in sizes if s not in full}
        left = total - sum(full.values())
        got = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: most * sizes[s] for s in got if got[s] > most * sizes[s]}
        if not over:
            return full | got
        full |= over


def test_targets_and_totals(spark):
    rows = [(i, "w " * (1 + i * 7919 % 90), [None, "a", "b", "Z", "é", "c"][i % 6 if i % 2 else 1]) for i in range(4000)]
    mix = mix_sources(with_clashing_names(documents(spark, rows)), block_rows=300).collect()
    assert len(mix) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in mix:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert target == pytest.approx(plain_targets(sizes))
    for source, words in taken.items():
        assert abs(words - target[source]) <= 45


def test_reruns_agree_whatever_the_partitions(spark):
    rows = [(i, "w " * (i % 50), "ab"[i % 2]) for i in range(1500)]
    docs = documents(spark, rows)
    runs = [sorted((r.doc_id, r.copies) for r in mix_sources(d, block_rows=200).collect()) for d in (docs, docs.repartition(5, "n_chars"))]
    assert runs[0] == runs[1]


def test_odd_rows_and_repeats(spark):
    docs = documents(spark, ODD_TEXTS)
    assert mix_sources(docs).count() == len(ODD_TEXTS)
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.where("false")).count() == 0
    assert mix_sources(documents(spark, [(1, None), (2, " ")])).where("copies > 0").count() == 0


def test_draw_keeps_number_and_size():
    sizes = [1 + i * 37 % 101 for i in range(500)]
    drawn = balanced_draw([0.3] * 500, sizes, 7, land=False)
    assert sum(0 < p < 1 for p in drawn) <= 2
    assert sum(drawn) == pytest.approx(150)
    assert sum(p * s for p, s in zip(drawn, sizes)) == pytest.approx(0.3 * sum(sizes))


def test_sources_with_few_documents_meet_their_target(spark):
    """Fifty sources of ten documents each, whose sizes differ a hundredfold."""
    rows = [(i, "w " * (20 + (i * i * 7919) % 1980), f"s{i % 50}") for i in range(500)]
    taken, target = {}, {}
    for r in mix_sources(documents(spark, rows)).collect():
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
    misses = sorted(abs(taken[s] - target[s]) / target[s] for s in target)
    assert misses[25] < 0.005 and misses[-1] < 0.03, misses
