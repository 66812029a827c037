"""SimHash groups against fingerprints and links computed one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bulkframe.llm.components import component_roots
from bulkframe.llm.simhash_groups import _links_under_key, drop_near_duplicates, near_duplicate_groups, wildcard_keys

from .rows import ODD_TEXTS, documents, with_clashing_names


def plain_simhash(text, words=3):
    tokens = (text or "").encode().lower().split()
    runs = [b" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=3):
    group = {p: p for p in prints}
    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= distance and group[p] != group[q]:
                old, new = sorted((group[p], group[q]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    return group


def check(rows, got):
    prints = {(i, t): plain_simhash(t) for i, t in rows}
    group = plain_groups(set(prints.values()))
    first = {}
    for (i, _), p in prints.items():
        if i is not None:
            first[group[p]] = min(first.get(group[p], i), i)
    want = sorted(((i, prints[i, t], first.get(group[prints[i, t]])) for i, t in rows), key=repr)
    assert sorted(((r.doc_id, r.print % 2**64, r.component_id) for r in got), key=repr) == want


def test_odd_rows(spark):
    check(ODD_TEXTS, near_duplicate_groups(with_clashing_names(documents(spark, ODD_TEXTS))).collect())


def test_edited_texts(spark):
    rng = random.Random(5)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 40, 400]))]
        for copy in range(8):
            edited = list(words)
            for _ in range(copy // 2):
                edited[rng.randrange(len(edited))] = "changed"
            rows.append((base * 100 + copy, " ".join(edited)))
    docs = documents(spark, rows)
    check(rows, near_duplicate_groups(docs).collect())
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.component_id for r in near_duplicate_groups(docs).collect()})


def test_only_the_copy_is_dropped_where_ids_are_missing_or_repeated(spark):
    rows = [(1, "one text of some words"), (None, "one text of some words"), (None, "quite another text"), (2, "one text of  some words"), (2, "a third text, unlike both")]
    kept = drop_near_duplicates(documents(spark, rows)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {rows[0], rows[2], rows[4]}


@pytest.mark.parametrize("distance", [2, 3, 5])
def test_linked_prints_share_a_key(spark, distance):
    rng = random.Random(distance)
    pairs = []
    for _ in range(300):
        p = rng.getrandbits(64)
        q = p
        for bit in rng.sample(range(64), distance):
            q ^= 1 << bit
        pairs.append(tuple(int(x) for x in np.array([p, q], np.uint64).view(np.int64)))
    df = spark.createDataFrame(pairs, "p bigint, q bigint")
    shared = F.arrays_overlap(wildcard_keys(F.col("p"), distance), wildcard_keys(F.col("q"), distance))
    assert df.where(~shared).count() == 0


def test_links_under_a_key_connect_without_all_pairs():
    chain = np.array([0, 0b111, 0b111111, 0xF0F0F0], np.int64)
    assert len(_links_under_key(chain, 3)) == 2
    dense = np.arange(4096, dtype=np.int64)
    assert len(_links_under_key(dense, 3)) == 4095


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(chain + star, "u bigint, v bigint")).collect()}
    assert roots == {i: 0 for i in range(1, 201)} | {1000 + i: 1000 for i in range(1, 300)}


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
