"""Held-out accuracy of the severity model, and odd inputs."""

import numpy as np
from pyspark.sql import functions as F

from branchmart.llm import toxicity
from branchmart.llm.toxicity import drop_toxic, fit_severity, learn_severity, severity_of, word_features


def test_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = learn_severity(docs, labels.where("doc_id % 4 <> 0"))
    scored = (docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
              .select("toxic", (severity_of(F.col("text"), model) >= 0.5).alias("rejected"))
              .groupBy("toxic").agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect())
    share = {r.toxic: r.share for r in scored}
    assert share[1] > 0.85 and share[0] < 0.01


def test_thresholds_are_ordered_and_severity_grows():
    # invented features: 0 is in every text, 1 in toxic ones, 2 in the gravest
    grades = np.array([0, 1, 2] * 200)
    features = [np.arange(g + 1) for g in grades]
    model = fit_severity(features, grades)
    assert np.all(np.diff(model.thresholds) > 0)
    scores = [sum(model.weights.get(int(f), 0) for f in range(g + 1)) for g in range(3)]
    assert scores[0] < scores[1] < scores[2]


def test_odd_inputs(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (1, "", 2.0), (None, "some text", 3.0), (2, "w " * 60_000, 4.0)],
                                 "doc_id long, text string, severity double")
    labels = spark.createDataFrame([(1, 0), (1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    assert drop_toxic(docs, labels).count() == 4
    assert drop_toxic(docs, labels.limit(0)).count() == 4
    assert drop_toxic(docs.limit(0), labels).count() == 0


def test_whole_words_are_read():
    assert word_features("stemsame") != word_features("stemsaid")
    # made-up run without spaces: what stands in its middle is found wherever it stands
    inside = word_features("坏话很多")
    assert len(inside & word_features("今天天气很好坏话很多大家再见")) >= 2


def test_extra_columns_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "fine", 7, 8, 9)] * 3 + [(2, None, 7, 8, 9)],
                                 "doc_id long, text string, labelled int, grade int, row int")
    labels = spark.createDataFrame([(1, 0), (1, 0), (2, 0)], "doc_id long, toxic int")
    assert drop_toxic(docs, labels).columns == docs.columns and drop_toxic(docs, labels).count() == 4


def test_only_telling_features_reach_the_driver(spark, monkeypatch):
    # made-up texts: "curse" tells toxic ones apart, "often" stands in them only a little more often than in all
    texts = [("curse " if i < 30 else "") + ("often " if i % 5 < 2 or i < 6 else "") + f"w{i}" for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(120)], "doc_id long, toxic int")
    fitted = []
    monkeypatch.setattr(toxicity, "fit_severity", lambda features, toxic: fitted.append((features, toxic)))
    learn_severity(docs, labels)
    features, toxic = fitted[0]
    assert len(toxic) == 120 and toxic.sum() == 30
    assert set(np.concatenate(features).tolist()) == word_features("curse")
