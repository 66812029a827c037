"""License notices against a search of every window of words; the texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from bulkframe.llm.license_scan import TEMPLATES, find_licenses

from .rows import ODD_TEXTS, documents, with_clashing_names


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_blocks(words, template, containment):
    """Stretches covered by windows that hold enough of the template, cut to the template's own words."""
    wanted = set(words_of(template))
    longest = int(len(words_of(template)) / containment + 1e-9)
    spans = []
    for start in range(len(words)):
        window = words[start:start + longest]
        if len(wanted & set(window)) < len(wanted) * containment - 1e-9 or window[0] not in wanted:
            continue
        last = max(i for i, word in enumerate(window) if word in wanted)
        spans.append((start, start + last + 1, len(wanted & set(window)) / len(wanted)))
    merged = []
    for start, end, share in spans:
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), max(share, merged[-1][2]))
        else:
            merged.append((start, end, share))
    return merged


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_blocks_equal_a_search_of_every_window(spark, containment):
    rng = random.Random(5)
    templates = [("x", "a b c d e"), ("y", "b b f, g H i j"), ("z", "k")]
    rows = [(i, " ".join(rng.choice("abcdefghijlmnop") for _ in range(rng.randint(0, 60))) + " K" * (i % 9 == 0)) for i in range(600)]
    got = {r.doc_id: r for r in find_licenses(documents(spark, rows), templates, {}, containment).collect()}
    for i, text in rows:
        want = sorted((label, *block) for label, template in templates for block in plain_blocks(words_of(text), template, containment))
        assert sorted(tuple(n) for n in got[i].notices) == want
        assert got[i].n_words == len(words_of(text))


def test_phrases_and_altered_notices(spark):
    altered = TEMPLATES[3][1].replace("hereby", "").replace("any person", "every single person")
    rows = [(20, "MIT License, mit-license; the mit licenses"), (21, f"Intro.\n{altered}\n\nend"), (22, "CC BY, acc by"),
            (23, "licensed under the GNU General Public Licence version 3"), (24, "a licence to the public, under general terms"), *ODD_TEXTS]
    found = find_licenses(with_clashing_names(documents(spark, rows))).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: r for r in found}
    assert [tuple(p) for p in got[20].phrases] == [("mit", 0), ("mit", 2)]
    assert [n.label for n in got[21].notices] == ["mit"] and got[21].notices[0].containment < 1
    assert [tuple(p) for p in got[22].phrases] == [("cc-by", 0)]
    assert [n.label for n in got[23].notices] == ["gpl"]
    assert not got[24].notices and got[1].n_words == 0 and got[8].n_words == 30_000
    assert find_licenses(documents(spark, [])).count() == 0
