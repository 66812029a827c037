"""The stages that drop or repeat documents decide for each row, also where ids are missing or repeated."""

from __future__ import annotations

from collections import Counter

import pytest

from bulkframe.llm.exact_dedup import drop_exact_duplicates
from bulkframe.llm.simhash_groups import drop_near_duplicates
from bulkframe.llm.source_mix import mix_sources, mixed_documents
from bulkframe.session import work_dir

from .rows import documents, with_clashing_names

PROSE = " ".join(f"word{i * i % 97} and{i}" for i in range(300))
# Made-up rows: repeated ones, copies without ids, and ids that other texts share.
ROWS = [(1, "a b c"), (1, "a b c"), (1, "a b c"), (2, "abc"), (None, "abc"), (None, "x y"), (None, "x y"), (None, "alone"), (3, "x  y"),
        (4, "other"), (4, "text of its own"), (None, PROSE), (None, PROSE + " end"), (5, PROSE + " stop"), (6, None), (7, ""), (None, None)]


@pytest.fixture(params=["stored", "derived"])
def docs(spark, request):
    rows = with_clashing_names(documents(spark, ROWS)).selectExpr("*", "'y' AS row_name", "'z' AS ROW_NAME_", "'q' AS _copies", "1 AS `odd.name`", "2 AS _text_digest")
    if request.param == "derived":
        return rows
    path = work_dir(spark, "stage-docs")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def test_one_row_of_equal_texts_stays(docs):
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    squeezed = lambda text: "".join((text or "").split())
    assert Counter(squeezed(r["text"]) for r in kept.collect()) == dict.fromkeys({squeezed(text) for _, text in ROWS}, 1)
    assert {(1, "a b c"), (3, "x  y"), (None, "alone"), (4, "other"), (6, None)} <= {(r["doc_id"], r["text"]) for r in kept.collect()}


def test_one_row_of_near_copies_stays(docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = Counter((r["doc_id"], r["text"]) for r in kept.collect())
    assert got == {(1, "a b c"): 1, (2, "abc"): 1, (3, "x  y"): 1, (None, "alone"): 1, (4, "other"): 1, (4, "text of its own"): 1,
                   (5, PROSE + " stop"): 1, (6, None): 1}


def test_the_mix_takes_each_row_as_often_as_it_was_drawn(docs):
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len((r["text"] or "").split()) for r in mixed.collect())
    drawn = mix_sources(docs)
    assert words == sum(r["size"] * r["copies"] for r in drawn.collect())
    target = drawn.first()["target"]
    assert abs(words - target) <= max(r["size"] for r in drawn.collect()) / 2
