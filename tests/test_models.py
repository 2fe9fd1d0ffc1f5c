"""Classifier and embedding laws on small made-up corpora."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from inkprint.config import FREQUENCY_PRESET
from inkprint.plans import classify as C
from inkprint.plans import embeddings as E
from inkprint.plans.tables import Tables
from inkprint.sources.token_files import scan_token_files

MARKERS = "від навіть про які до та як із що під на не для за тому це".split()

# Invented lines: each author leans on different function words.
STYLE = {
    3: "на це не на тому не що на",
    9: "від про які до від про навіть",
    10: "та як із та як під для за",
}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = []
    for label, words in STYLE.items():
        ws = words.split()
        for i in range(24):
            text = " ".join(ws[(i + j) % len(ws)] for j in range(5 + i % 4)) + " слово текст"
            split = "test" if i % 4 == 0 else "train"
            rows.append((f"c/raw/{split}/{label}_{i}", 1, split, label, text))
    rows.append(("c/raw/test/nolabel", 1, "test", None, "на це не"))
    rows.append(("c/raw/test/11_unseen", 1, "test", 11, "від про"))
    return spark.createDataFrame(rows, "path string, line_no int, split string, label int, text string")


@pytest.fixture(scope="module")
def model(corpus):
    return C.fit_text_classifier(corpus.where(F.col("split") == "train"), MARKERS,
                                 C.FREQUENCY_FEATURES, FREQUENCY_PRESET)


def test_predictions_are_training_labels_and_beat_majority(corpus, model):
    scored = C.score(model, corpus, ["path", "split", "label"]).collect()
    assert {r["prediction"] for r in scored} <= set(STYLE)
    test = [r for r in scored if r["split"] == "test" and r["label"] in STYLE]
    assert sum(r["correct"] for r in test) > len(test) / len(STYLE)
    by_path = {r["path"]: r for r in scored}
    assert by_path["c/raw/test/nolabel"]["correct"] is None
    assert by_path["c/raw/test/11_unseen"]["correct"] is False


def test_probabilities_are_softmax_of_coefficients(corpus, model):
    lr = next(s for s in model.stages if hasattr(s, "coefficientMatrix"))
    coef, intercept = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    out = model.transform(corpus).select(
        vector_to_array("features").alias("x"), vector_to_array("probability").alias("p"),
        "prediction", "_predicted_key").collect()
    labels = [int(k) for k in next(s for s in model.stages if hasattr(s, "getLabels")).getLabels()]
    assert labels == sorted(labels)  # 9 before 10: numeric order
    for r in out:
        z = coef @ np.array(r["x"]) + intercept
        p = np.exp(z - z.max())
        p /= p.sum()
        assert np.allclose(p, r["p"], atol=1e-9)
        assert abs(sum(r["p"]) - 1) < 1e-9
        assert labels[int(np.argmax(p))] == r["prediction"]


def test_saved_model_predicts_the_same(corpus, model, scratch):
    path = f"{scratch}/model"
    C.save_model(model, path)
    again = PipelineModel.load(path)
    a = {r["path"]: r["prediction"] for r in model.transform(corpus).collect()}
    b = {r["path"]: r["prediction"] for r in again.transform(corpus).collect()}
    assert a == b


def test_features_are_padded_frequencies(spark, model):
    df = spark.createDataFrame([("Не так, і не для нас.",), ("",)], "text string")
    rows = model.transform(df).select(vector_to_array("features").alias("f")).collect()
    assert rows[0]["f"][MARKERS.index("не")] == pytest.approx(3 / 22)
    assert rows[0]["f"][MARKERS.index("що")] == pytest.approx(1 / 22)
    assert rows[1]["f"] == pytest.approx([1 / 16] * 16)


def test_word_vectors_do_not_depend_on_partitions(spark, corpus):
    docs = corpus.select("path", F.split(F.lower("text"), " ").alias("tokens"))
    rows = docs.select("path", F.posexplode("tokens").alias("pos", "token"))
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (1, 13):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            found.append({r["word"]: r["vector"] for r in E.fit_word_vectors(rows.repartition(parts), 2, seed=7).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    vectors = found[0]
    assert vectors == found[1]
    assert set(vectors) == {t for r in docs.collect() for t in r["tokens"]}
    assert all(len(v) == 2 and np.isfinite(v).all() for v in vectors.values())
    means = {r["path"]: r["vector"] for r in E.mean_vectors(docs, E.fit_word_vectors(rows, 2, seed=7), 2).collect()}
    for row in docs.collect():
        assert np.allclose(means[row["path"]], np.mean([vectors[t] for t in row["tokens"]], axis=0), atol=1e-9)


def test_terms_in_similar_contexts_get_similar_vectors(spark):
    text = " ".join(f"the {noun} sleeps now we {verb} it again" for noun in ("cat", "dog") for verb in ("see", "hear")
                    for _ in range(20)).split()
    rows = spark.createDataFrame([("p", i, t) for i, t in enumerate(text)], "path string, pos int, token string")
    v = {r["word"]: np.array(r["vector"]) for r in E.fit_word_vectors(rows, 3).collect()}
    assert np.linalg.norm(v["cat"] - v["dog"]) < np.linalg.norm(v["cat"] - v["see"]) / 3


def test_mean_vectors_skip_unknown_tokens(spark):
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, 4.0])], "word string, vector array<double>")
    docs = spark.createDataFrame([("d1", ["a", "b", "b", "zz"]), ("d2", ["zz"]), ("d3", [])],
                                 "path string, tokens array<string>")
    got = {r["path"]: r["vector"] for r in E.mean_vectors(docs, vectors, 2).collect()}
    assert got["d1"] == pytest.approx([7 / 3, 10 / 3])
    assert got["d2"] == [0.0, 0.0] and got["d3"] == [0.0, 0.0]


def test_tokens_are_gone_through_once_for_all_models(spark, tables_root, monkeypatch):
    passes = []
    monkeypatch.setattr(E, "_near_buckets", lambda rows, seed, count=E._near_buckets: passes.append(1) or count(rows, seed))
    found = {(r["model"], r["word"]): r["vector"] for r in E.author_word_vectors(spark, f"{tables_root}/sf0.001").collect()}
    assert len(passes) == 1 and {m for m, _ in found} == {"7", "12", "unknown"}
    rows = scan_token_files(Tables(spark, f"{tables_root}/sf0.001").token_lines())
    alone = E.fit_word_vectors(E._sequence(rows.where("split = 'train' AND label = 7")), 3)
    assert {w: v for (m, w), v in found.items() if m == "7" and v} == {
        r["word"]: r["vector"] for r in alone.where(alone.word.isin([w for _, w in found])).collect()}
