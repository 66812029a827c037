"""Repeated passages against every 50-byte string of small corpora."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bulkframe.llm.repeated_passages import repeated_spans, triggers, without_spans

from .rows import ODD_TEXTS, documents, with_clashing_names


def plain_removed(rows):
    """Bytes to remove of each row, from a dictionary of all 50-byte strings."""
    first = {}
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for s in range(len(t) - 49):
            first[t[s:s + 50]] = min(first.get(t[s:s + 50], i), i)
    kept = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for s in range(len(t) - 49):
            if first[t[s:s + 50]] < i:
                gone[s:s + 50] = True
        kept.append((i, np.frombuffer(t, np.uint8)[~gone].tobytes(), int((np.diff(gone.astype(int), prepend=0) == 1).sum())))
    return sorted(kept)


def check(docs, rows):
    got = [(float("inf") if r.doc_id is None else r.doc_id, without_spans(bytes(r.text), r.starts, r.ends), len(r.starts or b"") // 4)
           for r in repeated_spans(docs).collect()]
    assert sorted(got) == plain_removed(rows)


def test_odd_rows(spark):
    rows = [r for r in ODD_TEXTS if r[0] != 8] + [(20, "é " * 60), (21, "word " * 40), (22, "word " * 60), (None, "word " * 30)]
    check(with_clashing_names(documents(spark, rows)), rows)


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvwxyz é"])
def test_passages_at_every_length_around_the_limit(spark, letters):
    rng = random.Random(len(letters))
    passages = ["".join(rng.choices(letters, k=n)) for n in (48, 49, 50, 51, 70, 300)]
    rows = [(i, "".join("".join(rng.choices(letters, k=rng.randrange(30))) + rng.choice(passages)[rng.randrange(3):] for _ in range(4)))
            for i in range(60)]
    rows += [(100, rows[3][1]), (-1, rows[5][1]), (101, passages[2]), (101, passages[2])]
    check(documents(spark, rows).repartition(5), rows)


def test_every_string_holds_a_trigger():
    rng = random.Random(0)
    for letters in ("a", "ab", "abcdef"):
        text = "".join(rng.choices(letters, k=3000)).encode()
        at = triggers(text)[0]
        for s in range(len(text) - 49):
            assert ((at >= s) & (at <= s + 18)).any()


def test_empty_table(spark):
    assert repeated_spans(documents(spark, [])).count() == 0
