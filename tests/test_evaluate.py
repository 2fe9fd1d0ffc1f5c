"""Cross-validation by whole files, distinctive terms and shared passages, on made-up texts."""

import pytest
from pyspark.sql import functions as F

from inkprint.operators.overlap import shared_runs
from inkprint.operators.profiles import delta_ranking
from inkprint.operators.terms import distinctive_terms
from inkprint.plans import evaluate


@pytest.fixture(scope="module")
def folds(spark, tables_root):
    return {r["fold"]: r for r in evaluate.cross_validated_accuracy(spark, f"{tables_root}/sf0.01").collect()}


def test_folds_add_up_and_beat_guessing(folds):
    total = folds.pop(None)
    for column in ("n_files", "n_lines", "n_correct"):
        assert total[column] == sum(r[column] for r in folds.values())
    assert total["accuracy"] == total["n_correct"] / total["n_lines"]
    assert total["n_lines"] < 500 or total["accuracy"] > 1 / 24


def test_lines_of_a_file_share_a_fold(spark):
    lines = spark.range(600).select(F.concat(F.lit("train/1_"), F.col("id") % 60).alias("path"))
    per_path = evaluate.with_folds(lines).groupBy("path").agg(F.count_distinct("fold").alias("n"), F.min("fold").alias("f"))
    rows = per_path.collect()
    assert {r["n"] for r in rows} == {1} and {r["f"] for r in rows} == {1, 2, 3, 4, 5}


def test_a_single_file_has_nothing_to_learn_from(spark):
    from pyspark.ml.linalg import Vectors
    features = spark.createDataFrame([("train/1_a", 1, 1, Vectors.dense(1.0))], ["path", "fold", "label", "features"])
    rows = evaluate.held_out_predictions(features, evaluate.FREQUENCY_PRESET).collect()
    assert [(r["path"], r["correct"]) for r in rows] == [("train/1_a", False)]


def test_parameter_search_chooses_the_best_setting(spark, tables_root):
    rows = evaluate.classifier_parameter_search(spark, f"{tables_root}/sf0.01", (0.01, 0.1), (0.1,)).collect()
    assert len(rows) == 2
    chosen, = (r for r in rows if r["chosen"])
    assert (chosen["n_correct"], chosen["regularization"]) == max((r["n_correct"], r["regularization"]) for r in rows)
    assert [r["test_accuracy"] is None for r in rows] == [not r["chosen"] for r in rows]


def test_distinctive_terms(spark):
    rows = [("1", "так"), ("1", "так"), ("1", "ні"), ("2", "ні"), ("2", "ні"), ("2", "ще"), (None, "так")]
    df = spark.createDataFrame(rows, "label string, token string").withColumn("label", F.col("label").cast("int"))
    found = [(r["label"], r["rank"], r["token"], r["n"], r["n_others"]) for r in distinctive_terms(df).collect()]
    assert sorted(found) == [(1, 1, "так", 2, 0), (2, 1, "ще", 1, 0), (2, 2, "ні", 2, 1)]
    assert distinctive_terms(df.where("label = 1")).count() == 0
    assert distinctive_terms(df.where("false")).count() == 0


def test_shared_runs(spark):
    schema = "path string, label int, text string"
    known = spark.createDataFrame([("a", 1, "один два три чотири п'ять шість"), ("b", 1, "коротко")], schema)
    docs = spark.createDataFrame([("x", None, "ОДИН, два\nтри чотири (п'ять) сім"), ("y", 2, ""), ("z", 3, None),
                                  ("w", 3, "один два три чотири п'ять шість")], schema)
    found = {r["path"]: (r["n_runs"], r["n_shared"], r["share"]) for r in shared_runs(docs, known).collect()}
    assert found == {"x": (2, 1, 0.5), "y": (0, 0, None), "z": (0, 0, None), "w": (2, 2, 1.0)}


def test_marker_importance_compares_with_the_whole_classifier(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    rows = {r["left_out"]: r for r in evaluate.marker_importance(spark, folder).collect()}
    whole = evaluate.frequency_author_classifier(spark, folder).where("split = 'test' AND label IS NOT NULL")
    assert len(rows) == 17 and rows[None]["accuracy_loss"] == 0
    assert (rows[None]["n_test"], rows[None]["n_correct"]) == (whole.count(), whole.where("correct").count())
    for r in rows.values():
        assert r["n_test"] == rows[None]["n_test"]
        assert r["accuracy_loss"] == (rows[None]["n_correct"] - r["n_correct"]) / r["n_test"]


def test_delta_ranking(spark):
    """Made-up token rows: author 1 writes mostly "i", author 2 mostly "a"."""
    schema = "path string, label int, token string"
    known = spark.createDataFrame([("k1", 1, t) for t in "i i i a x".split()] + [("k2", 2, t) for t in "a a a i x".split()]
                                  + [("k3", None, "i")], schema)
    texts = spark.createDataFrame([("t", None, t) for t in "i i i a x".split()] + [("u", 2, "x")], schema)
    for block in (1, 256):
        found = {(r["path"], r["candidate"]): (r["rank"], r["distance"])
                 for r in delta_ranking(texts, known, ["i", "a", "none"], block).collect()}
        assert found == {("t", 1): (1, 0.0), ("t", 2): (2, 2.0), ("u", 1): (1, 2.0), ("u", 2): (2, 2.0)}
    assert delta_ranking(texts, known.where("label = 1"), ["i", "a"]).count() == 0
    assert delta_ranking(texts, known.where("false"), ["i", "a"]).count() == 0
    assert delta_ranking(texts.where("false"), known, ["i", "a"]).count() == 0
