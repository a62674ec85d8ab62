from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftwise.llm import language_id, quality_model, queries, sampling
from tests.llm.helpers import ODD_TEXTS, clashing, documents, prose


def test_quality_of_held_out_documents(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    scores = queries.quality_scores(spark, folder)
    labels = queries.read(spark, folder, "labels")
    rows = scores.filter("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.25


def test_quality_scores_of_odd_texts(spark):
    labelled = spark.createDataFrame(
        [(i, prose(i, 200), 1) for i in range(40)] + [(100 + i, f"buy{i % 7}!! " * 60, 0) for i in range(40)]
        + [(900, None, 1), (901, "text", None), (902, "", 0)], "doc_id long, text string, label int",
    )
    docs = clashing(documents(spark, list(enumerate(ODD_TEXTS)) + [(50, prose(99, 300)), (51, "buy3!! " * 50)]))
    found = {r.doc_id: r.score for r in quality_model.score_quality(docs, quality_model.fit_model(labelled, labelled)).collect()}
    assert len(found) == len(ODD_TEXTS) + 2 and all(0 <= s <= 1 for s in found.values())
    assert found[50] > 0.5 > found[51] and found[0] == found[1]
    unlabelled = quality_model.fit_model(labelled, labelled.filter("label > 5"))
    assert {r.score for r in quality_model.score_quality(docs, unlabelled).collect()} == {0.5}


def test_language_of_held_out_documents(spark, sf001):
    found = queries.languages(spark, sf001).filter("held_out").join(queries.read(spark, sf001, "documents"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    labelled = documents(spark, [(i, prose(i, 50)) for i in range(20)]).union(
        documents(spark, [(i, prose(i, 50).upper()) for i in range(20, 40)]).withColumn("lang", F.lit("XX"))
    ).union(documents(spark, [(90, None), (91, "x")]).withColumn("lang", F.lit(None)))
    network = language_id.fit_network(labelled)
    assert network.languages == ["XX", "en"]
    docs = clashing(documents(spark, [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(50, "123 !?"), (51, "HAJJEB " * 9), (52, "½ ②"), (53, "Ⅷ")]))
    found = {r.doc_id: r for r in language_id.predict_languages(docs, network).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 12, 50, 52, 53}
    assert found[51].lang_pred == "XX" and all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.fit_network(labelled.filter("doc_id < 0"))
    assert {r.lang_pred for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("length", [1, 3, 4, 253, 256, 257, 1000])
def test_windows_cover_every_place_of_every_filter(length):
    text = "".join(chr(33 + i % 90) for i in range(length))
    rows = [bytes(row) for row in language_id.windows(text)]
    width = max(language_id.WIDTHS)
    for start in range(max(1, length - width + 1)):
        assert any(text[start:start + width].encode() in row for row in rows)
    assert all(len(row) == language_id.WINDOW_BYTES for row in rows)


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    network = language_id.Network(["a", "b", "c"])
    rows = rng.integers(0, 256, (6, language_id.WINDOW_BYTES)).astype(np.uint8)
    labels = np.array([0, 1, 2, 0, 1, 2])
    gradients = network._gradients(rows, labels)

    def loss():
        network.compile()
        return -np.log(language_id.softmax(network.evidence(rows).astype(np.float64))[np.arange(6), labels]).mean()

    for weight, gradient in zip((network.bias, network.output, network.output_bias), gradients[1:]):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = weight[place]
        weight[place] = before + 1e-2
        up = loss()
        weight[place] = before - 1e-2
        down = loss()
        weight[place] = before
        assert (up - down) / 2e-2 == pytest.approx(gradient[place], rel=0.05)


def test_sampling_moves_no_texts(spark):
    docs = documents(spark, [(i, "é" * 50_000 + str(i), "a") for i in range(30)] + [(30, None), (31, ""), (5, "twice")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(5, 1), (6, None)], "doc_id long, label int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = sampling.excerpts(docs, labels.limit(9))._jdf.queryExecution().executedPlan().toString()
        rows, sizes = sampling.sample_classes(docs, labels, "label", 1000)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sizes == {0: 20, 1: 21} and sorted(r.doc_id for r in rows) == sorted([*range(30), 5, 31])
    assert {len(r.text) for r in rows} == {sampling.EXCERPT, 5, 0}
