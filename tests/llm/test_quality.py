"""The quality model on held-out documents and on made-up tables."""

import os

import numpy as np

from outbreak_lens.llm.quality import MEASURES, document_quality, fit, score_quality
from tests.conftest import sf_dir
from tests.llm.rows import ODD_TEXTS


def test_interaction_of_two_measures_is_learnt():
    rng = np.random.default_rng(0)
    x = rng.random((4000, len(MEASURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_held_out_accuracy(spark):
    tables = sf_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    rows = document_quality(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    ranked = (good.score.to_numpy()[:, None] > bad.score.to_numpy()).mean()
    print("ranked", ranked, "kept", good.predicted.mean(), "rejected", 1 - bad.predicted.mean())
    assert ranked > 0.95 and good.predicted.mean() > 0.98 and bad.predicted.mean() < 0.2


def test_odd_rows(spark, scratch):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "x", 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, None), (None, 1)], "doc_id long, quality int")
    got = score_quality(docs, labels, f"{scratch}/a").collect()
    assert len(got) == len(ODD_TEXTS) + 1 and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in score_quality(docs, labels.limit(0), f"{scratch}/b").collect()} == {0.5}
    assert score_quality(docs.limit(0), labels, f"{scratch}/c").collect() == []
