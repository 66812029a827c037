"""First-claim resolution against a sequential walk."""

from __future__ import annotations

import random

from bulkframe.operators.claims import resolve_first_claims


def sequential(items):
    taken, accepted = set(), {}
    for order, keys in sorted(items.items()):
        ok = not (keys & taken)
        accepted[order] = ok
        if ok:
            taken |= keys
    return accepted


def test_matches_a_sequential_walk(spark):
    rnd = random.Random(7)
    items = {i: {f"k{rnd.randrange(25)}" for _ in range(rnd.randrange(1, 4))} for i in range(60)}
    items[60] = {"k0", "k1"}
    rows = [(f"item{o:03d}", o, k) for o, keys in items.items() for k in keys]
    df = spark.createDataFrame(rows, "item string, ord int, key string")
    got = {r["item"]: r["accepted"] for r in resolve_first_claims(df, "item", "ord", "key").collect()}
    want = {f"item{o:03d}": ok for o, ok in sequential(items).items()}
    assert got == want


def test_chain_where_a_rejected_item_frees_a_key(spark):
    # a takes k1; b (k1, k2) loses to a; c (k2) may then take k2.
    df = spark.createDataFrame([("a", 1, "k1"), ("b", 2, "k1"), ("b", 2, "k2"), ("c", 3, "k2")],
                               "item string, ord int, key string")
    got = {r["item"]: r["accepted"] for r in resolve_first_claims(df, "item", "ord", "key").collect()}
    assert got == {"a": True, "b": False, "c": True}
