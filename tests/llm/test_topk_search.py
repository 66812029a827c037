"""Top-k search against BM25 scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from bulkframe.llm import topk_search
from bulkframe.llm.topk_search import search_documents

from .rows import ODD_TEXTS, documents, with_clashing_names


def terms(text):
    return Counter(re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower().replace(",", "").replace(".", "")))


def plain_search(rows, queries, k):
    docs = [(i, terms(t)) for i, t in rows if i is not None]
    mean = max(1, sum(sum(c.values()) for _, c in docs) / len(docs))
    seen = Counter(w for _, c in docs for w in c)
    out = []
    for q, text in queries:
        scored = []
        for i, c in docs:
            size = sum(c.values())
            score = sum(n * math.log(1 + (len(docs) - seen[w] + 0.5) / (seen[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * size / mean))
                        for w, n in terms(text).items() if w in c)
            if score > 0:
                scored.append((-round(score, 6), i))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def check(docs, rows, queries, k=10):
    got = sorted((r.query_id, r["rank"], r.doc_id, round(r.score, 6)) for r in search_documents(docs, queries, k).collect())
    assert got == plain_search(rows, [(r.doc_id, r.text) for r in queries.collect()], k)


def test_exact_over_several_shards(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        words = [f"{'ab'[i % 2]}{int(rng.paretovariate(0.6)) % 800}" for _ in range(rng.choice([0, 5, 60]))]
        rows.append((i, ", ".join(words)))
    rows += [(2000 + i, rows[50][1]) for i in range(15)]
    docs = documents(spark, rows).repartition(4)
    check(docs, rows, docs.where("doc_id % 50 = 0"))


def test_odd_rows(spark):
    rows = [r for r in ODD_TEXTS if r[0] != 4] + [(4, "one")]
    docs = documents(spark, rows)
    check(with_clashing_names(docs), rows, docs.where("doc_id > 2"), 3)
    assert search_documents(docs.where("false"), docs).count() == 0
    assert search_documents(docs, docs.where("false")).count() == 0


def test_blocks_of_queries_give_the_same(spark, monkeypatch):
    rows = [(i, f"w{i % 7} w{i % 11} w{i % 13}") for i in range(300)]
    docs = documents(spark, rows)
    monkeypatch.setattr(topk_search, "QUERY_BYTES", 400)
    check(docs, rows, docs.where("doc_id % 5 = 0"), 4)


def test_growing_shares_give_the_same(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.choice([1, 4, 30])))) for i in range(700)]
    rows += [(1000 + i, rows[20][1]) for i in range(150)] + [(20, rows[20][1])] * 3
    docs = documents(spark, rows).repartition(3)
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 16)
    shares = topk_search._shares(docs)
    assert len(shares) == 3 and sum(s.count() for s in shares) == len(rows)
    check(docs, rows, docs.where("doc_id % 10 = 0").distinct(), 5)


def test_smallest_ids_of_many_copies_win_wherever_they_are_searched(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(90)}" for _ in range(rng.randint(3, 12))) for _ in range(24)]
    rows = [(i, texts[i % 24]) for i in reversed(range(6000))]
    docs = documents(spark, rows).coalesce(1)
    check(docs, rows, docs.where("doc_id < 24"))


def test_more_blocks_of_queries_do_not_read_the_documents_again(spark, monkeypatch):
    rows = [(i, f"w{i % 7} w{i % 11} w{i % 13}") for i in range(300)]
    docs = documents(spark, rows)
    queries = docs.where("doc_id % 5 = 0")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    search_documents(docs.mapInPandas(counted, docs.schema), queries).collect()
    for_one_block = read.value
    monkeypatch.setattr(topk_search, "QUERY_BYTES", 200)
    search_documents(docs.mapInPandas(counted, docs.schema), queries).collect()
    assert 0 < for_one_block == read.value - for_one_block
