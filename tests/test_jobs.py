"""Laws of the model and stream jobs over the sf0.01 tables, where no SQL states the result."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkprint.plans import classify as C
from inkprint.plans import embeddings as E
from inkprint.plans import jobs as J


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="module")
def scored(spark, folder):
    return C.frequency_author_classifier(spark, folder).collect()


@pytest.fixture(scope="module")
def lines(spark, folder):
    return J.scan_lines(spark, folder).collect()


def train_labels(lines):
    return {r["label"] for r in lines if r["split"] == "train" and r["label"] is not None}


def test_frequency_classifier_scores_every_line(scored, lines):
    assert sorted((r["path"], r["line_no"]) for r in scored) == sorted((r["path"], r["line_no"]) for r in lines)
    labels = train_labels(lines)
    assert {r["prediction"] for r in scored} <= labels
    for r in scored:
        assert (r["correct"] is None) == (r["label"] is None)
        if r["label"] is not None:
            assert r["correct"] == (r["prediction"] == r["label"])


def test_confusion_matrix_laws(spark, folder, scored):
    matrix = C.classifier_confusion_matrix(spark, folder).collect()
    held_out = [r for r in scored if r["split"] == "test" and r["label"] is not None]
    per_label = {}
    for r in matrix:
        per_label[r["label"]] = per_label.get(r["label"], 0) + r["n"]
    assert per_label == {lab: sum(1 for r in held_out if r["label"] == lab) for lab in per_label}
    assert sum(per_label.values()) == len(held_out)
    assert sum(r["n"] for r in matrix if r["label"] == r["prediction"]) == sum(r["correct"] for r in held_out)


def test_preset_comparison(spark, folder):
    rows = {r["preset"]: r for r in C.classifier_preset_comparison(spark, folder).collect()}
    assert set(rows) == {"frequency", "count", "unpadded_count"}
    assert len({r["n_test"] for r in rows.values()}) == 1
    for r in rows.values():
        assert r["accuracy"] == pytest.approx(r["n_correct"] / r["n_test"])


def test_coefficients_and_probabilities(spark, folder, lines):
    coef = C.fit_classifier(spark, folder).collect()
    labels = train_labels(lines)
    assert {r["label"] for r in coef} == labels
    assert all(sum(1 for r in coef if r["label"] == lab) == 17 for lab in labels)
    probs = C.score_documents(spark, folder).collect()
    k = len(labels)
    assert all(1 / k - 1e-12 <= r["probability"] <= 1 + 1e-12 for r in probs)
    tokens = {(r["path"], r["line_no"]): tuple(r["tokens"]) for r in J.regex_tokenize(spark, folder).collect()}
    by_tokens = {}
    for r in probs:
        by_tokens.setdefault(tokens[(r["path"], r["line_no"])], set()).add(r["prediction"])
    assert all(len(p) == 1 for p in by_tokens.values())


def test_profile_classifier(spark, folder):
    groups = C.profile_author_classifier(spark, folder).collect()
    rows = J.scan_token_files(spark, folder)
    sizes = {(r["split"], r["label"]): r["count"] for r in rows.groupBy("split", "label").count().collect()}
    assert {(r["split"], r["label"]): r["n_tokens"] for r in groups} == sizes
    trained = {r["label"] for r in groups if r["split"] == "train" and r["label"] is not None}
    assert {r["prediction"] for r in groups} <= trained


def test_document_classifier_and_embeddings(spark, folder):
    docs = J.scan_documents(spark, folder).count()
    assert C.document_author_classifier(spark, folder).count() == docs
    emb = E.embedding_author_classifier(spark, folder).collect()
    assert len(emb) == docs and all(r["prediction"] is not None for r in emb)
    vectors = E.document_vectors(spark, folder).collect()
    assert len(vectors) == docs
    assert all(len(r["vector"]) == 2 and np.isfinite(r["vector"]).all() for r in vectors)
    assert all(r["vector"] == [0.0, 0.0] for r in vectors if r["n_tokens"] == 0)


def test_probe_lookups(spark, folder):
    words = {r["word"]: r["vector"] for r in E.word_vectors(spark, folder).collect()}
    assert all(len(v) == 3 and np.isfinite(v).all() for v in words.values())
    distinct = {r["token"] for r in J.scan_token_files(spark, folder).select("token").distinct().collect()}
    assert set(words) == distinct
    looked = {r["word"]: r["vector"] for r in E.word_vector_lookup(spark, folder).collect()}
    assert set(looked) == {"бо", "що"}
    for w, v in looked.items():
        assert v == words.get(w)
    rows = J.scan_token_files(spark, folder)
    per_model = {r["model"]: {} for r in E.author_word_vectors(spark, folder).collect()}
    for r in E.author_word_vectors(spark, folder).collect():
        per_model[r["model"]][r["word"]] = r["vector"]
    for name, found in per_model.items():
        subset = rows.where(F.col("split") == "test") if name == "unknown" else \
            rows.where((F.col("split") == "train") & (F.col("label") == int(name)))
        present = {r["token"] for r in subset.where(F.col("token").isin("бо", "що")).select("token").distinct().collect()}
        assert {w for w, v in found.items() if v is not None} == present


def test_padding_appends_exactly_the_markers(spark, folder):
    from inkprint.functions import text as T
    from inkprint.plans.tables import Tables

    markers = Tables(spark, folder).markers("frequency")
    padded = J.pad_markers(spark, folder).select("path", "line_no", T.regex_tokens("padded").alias("p"))
    plain = J.regex_tokenize(spark, folder)
    rows = padded.join(plain, ["path", "line_no"]).collect()
    assert rows and all(r["p"] == r["tokens"] + markers for r in rows)
    sentences = J.load_train_test(spark, folder).collect()
    suffix = " " + " ".join(markers)
    assert all(r["sentence"].endswith(suffix) for r in sentences)
