"""Exact duplicates against a dictionary of squeezed texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from bulkframe.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

from .rows import ODD_TEXTS, documents, with_clashing_names


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0, i))
    out = []
    for i, text in rows:
        squeezed = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        best = min(groups[squeezed])
        out.append((i, best[3], len(groups[squeezed]), (-len(text or ""), i) == (best[0], best[3]),
                    hashlib.sha256(squeezed.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_odd_rows(spark):
    docs = with_clashing_names(documents(spark, ODD_TEXTS))
    got = exact_duplicates(docs).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected(ODD_TEXTS)


def test_non_breaking_space_is_content_and_longest_original_stays(spark):
    rows = [(5, "a b"), (3, "ab"), (9, "a  b"), (2, "a b"), (1, "a  b")]
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(documents(spark, rows)).collect()}
    assert got == {5: (1, 4), 3: (1, 4), 9: (1, 4), 1: (1, 4), 2: (2, 1)}


def test_large_group_and_dropping(spark):
    rows = [(i, "same text") for i in range(2000)] + [(5000, "other"), (None, "same text")]
    docs = documents(spark, rows).repartition(7)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 5000]


def test_only_the_copy_is_dropped_where_ids_are_missing_or_repeated(spark):
    rows = [(1, "a copy"), (None, "a copy"), (None, "unique"), (None, None), (2, "a copy"), (2, "other"), (3, "a  copy")]
    kept = drop_exact_duplicates(with_clashing_names(documents(spark, rows))).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, "unique"), (None, None), (2, "other"), (3, "a  copy")}


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
