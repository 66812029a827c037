"""Runs against a search of every period, and texts cut to one copy of each run."""

from __future__ import annotations

import hashlib
import random

import pytest

from bulkframe.llm.periodic_runs import collapse_runs, run_report

from .rows import ODD_TEXTS, documents, with_clashing_names


def plain_runs(words, min_length, min_repeats):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        i = period
        while i < len(words):
            start = i - period
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            length = i - start
            run = words[start:i]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if length >= max(min_length, min_repeats * period) and not smaller:
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_text(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_texts(seed, count):
    """Random words in which earlier phrases are repeated at random, so that runs touch and overlap."""
    rng = random.Random(seed)
    for i in range(count):
        words: list[str] = []
        for _ in range(rng.randint(0, 25)):
            if words and rng.random() < 0.4:
                words += words[-rng.randint(1, min(7, len(words))):] * rng.randint(1, 5)
            else:
                words.append(rng.choice("abcdefé"[:rng.choice([2, 7])]))
        yield i, "  ".join(words)


@pytest.mark.parametrize("min_length,min_repeats", [(6, 4), (2, 2), (9, 3)])
def test_runs_and_collapsed_texts_are_exact(spark, min_length, min_repeats):
    rows = list(made_texts(min_length, 400))
    got = {r.doc_id: r for r in collapse_runs(documents(spark, rows), min_length, min_repeats).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = text.split()
        want = plain_runs(words, min_length, min_repeats)
        assert [tuple(run) for run in got[i].runs] == want
        assert got[i].text == plain_text(words, want)


def test_odd_rows(spark):
    rows = [*ODD_TEXTS, (9, "no break space " * 3), (10, " a b " * 70_000 + "c")]
    got = run_report(with_clashing_names(documents(spark, rows))).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    empty = hashlib.sha256(b"").hexdigest()
    assert by_id[1] == (1, 0, None, None, None, None, empty, empty)
    assert by_id[7].n_runs == 0  # no-break spaces do not separate words
    assert by_id[8][1:6] == (1, 0, 30_000, 1, 30_000_000)
    assert by_id[10][1:6] == (1, 0, 140_000, 2, 70_000_000)
    assert by_id[10].runs_sha256 == hashlib.sha256(b"0,140000,2\n").hexdigest()
    assert by_id[10].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert run_report(documents(spark, [])).count() == 0
