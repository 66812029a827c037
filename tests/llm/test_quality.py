"""The quality classifier on held-out documents and odd texts."""

from __future__ import annotations

import random

import numpy as np

from bulkframe.llm.quality import (document_quality, fit_quality, keep_good_documents, quality_score, text_features,
                                   train_quality)

from ..conftest import data_dir
from .rows import ODD_TEXTS, documents, with_clashing_names


def made_up(spark, n=400):
    """Texts made up for the test: every third one is shouted."""
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(30)]
        good = i % 3 > 0
        rows.append((i, " ".join(words if good else [w + "!!" for w in words])))
        labels.append((i, int(good), 0))
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_separates_and_keeps_columns(spark):
    docs, labels = made_up(spark)
    kept = keep_good_documents(with_clashing_names(docs), labels)
    assert kept.columns == with_clashing_names(docs).columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(400) if i % 3]


def test_odd_texts_get_scores(spark):
    docs, labels = made_up(spark)
    model = train_quality(docs, labels)
    odd = documents(spark, ODD_TEXTS)
    scores = [r[0] for r in odd.select(quality_score(odd["text"], model)).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1]


def test_labels_of_one_class_or_none(spark):
    docs, labels = made_up(spark, 30)
    for some in (labels.where("quality = 1"), labels.where("false"), labels.selectExpr("doc_id", "CAST(NULL AS INT) quality", "toxic")):
        model = train_quality(docs, some)
        assert 0 <= model.score(b"anything") <= 1
    assert train_quality(docs.where("false"), labels).score(b"anything") > 0


def test_fit_ignores_the_order_of_equal_rows():
    rows = [text_features(t) for t in (b"good text here", b"bad!! text!!") * 20]
    good = np.array([True, False] * 20)
    model = fit_quality(rows, good, 0.5)
    assert model.score(b"good text here") > 0.5 > model.score(b"bad!! text!!")


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = document_quality(spark, folder).where("held_out").join(labels, "doc_id").select("score", "quality", "predicted").toPandas()
    good, poor = held[held.quality == 1], held[held.quality == 0]
    wins = (good.score.to_numpy()[:, None] > poor.score.to_numpy()).mean()
    assert wins > 0.97
    assert (good.predicted == 1).mean() > 0.98 and (poor.predicted == 0).mean() > 0.8
