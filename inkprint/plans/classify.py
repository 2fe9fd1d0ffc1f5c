"""Author classifiers: marker features, multinomial logistic regression, scoring.

A fitted classifier is one saved PipelineModel that takes raw text and returns an author:
pad (optional) -> RegexTokenizer -> CountVectorizerModel over the markers -> scaling by
the inverse token count (optional) -> LogisticRegressionModel -> index back to the label.
Because featurizing is inside the model, batch and streaming scoring load it and apply it
to raw lines with no other code.

Labels are integers; they are indexed from 0 in ascending numeric order for fitting (a
StringIndexer over zero-padded label text, so 10 follows 9), and predictions are mapped
back to the original labels. Rows with a null or unseen label are still scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (CountVectorizerModel, IndexToString, Interaction,
                                RegexTokenizer, SQLTransformer, StringIndexer)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.config import (COUNT_PRESET, DELIMS, FREQUENCY_LIST, FREQUENCY_PRESET,
                             PROFILE_PRESET, UNPADDED_COUNT_PRESET, Preset)
from inkprint.operators.profiles import group_marker_counts, profile_values
from inkprint.plans.tables import Tables
from inkprint.session import path_exists, work_dir
from inkprint.sources import articles as A
from inkprint.sources.token_files import scan_token_files

LABEL_KEY_WIDTH = 10

@dataclass(frozen=True)
class FeatureSpec:
    """How marker features are made from text: padding with the markers, and scaling by
    the inverse token count. Padded and scaled gives (c+1)/(N+K); padded alone c+1;
    neither, the plain count c."""

    padded: bool
    scaled: bool


FREQUENCY_FEATURES = FeatureSpec(padded=True, scaled=True)
COUNT_FEATURES = FeatureSpec(padded=True, scaled=False)
UNPADDED_FEATURES = FeatureSpec(padded=False, scaled=False)


def _sql_literal(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def label_key(label: Column | str) -> Column:
    """Zero-padded label text, whose alphabetical order is the numeric order."""
    col = F.col(label) if isinstance(label, str) else label
    return F.lpad(col.cast("string"), LABEL_KEY_WIDTH, "0")


def marker_featurizer(markers: Sequence[str], spec: FeatureSpec, text_col: str = "text",
                      features_col: str = "features") -> list[Transformer]:
    """Transformers turning `text_col` into a marker feature vector `features_col`."""
    stages: list[Transformer] = []
    source = text_col
    if spec.padded:
        pad = " " + " ".join(markers)
        stages.append(SQLTransformer(
            statement=f"SELECT *, concat(lower({text_col}), {_sql_literal(pad)}) AS _sentence FROM __THIS__"))
        source = "_sentence"
    stages.append(RegexTokenizer(inputCol=source, outputCol="_tokens", pattern=DELIMS, gaps=True,
                                 toLowercase=True, minTokenLength=1))
    counts_col = "_counts" if spec.scaled else features_col
    stages.append(CountVectorizerModel.from_vocabulary(list(markers), inputCol="_tokens",
                                                       outputCol=counts_col))
    if spec.scaled:
        stages.append(SQLTransformer(
            statement="SELECT *, CASE WHEN size(_tokens) = 0 THEN 0.0 "
                      "ELSE 1.0D / size(_tokens) END AS _inv FROM __THIS__"))
        stages.append(Interaction(inputCols=["_inv", counts_col], outputCol=features_col))
    return stages


def _logistic(preset: Preset, features_col: str) -> LogisticRegression:
    lr = LogisticRegression(featuresCol=features_col, labelCol="_label_index",
                            predictionCol="_prediction_index", rawPredictionCol="_raw",
                            probabilityCol="probability", maxIter=preset.max_iter,
                            regParam=preset.reg_param, family=preset.family)
    if preset.elastic_net is not None:
        lr.setElasticNetParam(preset.elastic_net)
    return lr


def fit_indexed(train: DataFrame, preset: Preset, features_col: str = "features",
                label: str = "label") -> tuple[list[Transformer], object, list[str]]:
    """Fits a logistic regression on rows with a non-null label.

    Returns the stages that turn features into `prediction` (the model and the decoding
    back to labels), the LogisticRegressionModel, and the class labels as text.
    """
    labelled = (train.where(F.col(label).isNotNull())
                .select(features_col, label_key(label).alias("_label_key"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if labelled.isEmpty():
            raise ValueError("there is no labelled training row to fit a classifier to")
        indexer = StringIndexer(inputCol="_label_key", outputCol="_label_index",
                                stringOrderType="alphabetAsc").fit(labelled)
        lr_model = _logistic(preset, features_col).fit(indexer.transform(labelled))
    finally:
        labelled.unpersist()
    decode = [IndexToString(inputCol="_prediction_index", outputCol="_predicted_key",
                            labels=indexer.labels),
              SQLTransformer(statement="SELECT *, CAST(_predicted_key AS INT) AS prediction FROM __THIS__")]
    return [lr_model, *decode], lr_model, list(indexer.labels)


def fit_text_classifier(train: DataFrame, markers: Sequence[str], spec: FeatureSpec,
                        preset: Preset, text_col: str = "text") -> PipelineModel:
    """A PipelineModel from raw text to `prediction`, fitted on labelled training rows."""
    featurizer = marker_featurizer(markers, spec, text_col=text_col)
    features = PipelineModel(stages=featurizer).transform(train.where(F.col("label").isNotNull()))
    scoring, _, _ = fit_indexed(features.select("features", "label"), preset)
    return PipelineModel(stages=[*featurizer, *scoring])


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """keep..., prediction, correct (prediction = label; null when the label is null)."""
    out = model.transform(rows)
    return out.select(*keep, "prediction", (F.col("prediction") == F.col("label")).alias("correct"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes a result as Parquet and returns it read back, so later steps start from the
    stored table instead of recomputing its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- jobs

PRESETS = {
    "frequency": (FREQUENCY_FEATURES, FREQUENCY_PRESET),
    "count": (COUNT_FEATURES, COUNT_PRESET),
    "unpadded_count": (UNPADDED_FEATURES, UNPADDED_COUNT_PRESET),
}


def model_path(spark: SparkSession, folder: str, name: str) -> str:
    return work_dir(spark, "models", name, folder)


def _fit_and_score(texts: DataFrame, markers: Sequence[str], spec: FeatureSpec, preset: Preset,
                   keep: Sequence[str], features_out: str, model_out: str) -> DataFrame:
    """Fits on labelled train rows, saves the model from text to author, and scores all rows.

    The features are written once, in few files when they are small, and both the fit and
    the scores start from them, so the texts are read a single time.
    """
    featurizer = marker_featurizer(markers, spec)
    features = PipelineModel(stages=featurizer).transform(texts).select(*keep, "features")
    features = write_table(features.hint("rebalance"), features_out)
    scoring, _, _ = fit_indexed(features.where(F.col("split") == "train"), preset)
    save_model(PipelineModel(stages=[*featurizer, *scoring]), model_out)
    return score(PipelineModel(stages=scoring), features, keep)


def line_classifier(spark: SparkSession, folder: str, preset_name: str = "frequency",
                    model_out: str | None = None, table_out: str | None = None) -> DataFrame:
    """Fits on train lines with a label, saves the model, scores every line and writes them.

    Columns: path, line_no, split, label, prediction, correct.
    """
    spec, preset = PRESETS[preset_name]
    t = Tables(spark, folder)
    scored = _fit_and_score(A.scan_lines(t.article_files()), t.markers(FREQUENCY_LIST), spec, preset,
                            ["path", "line_no", "split", "label"],
                            work_dir(spark, "features", preset_name, folder),
                            model_out or model_path(spark, folder, preset_name))
    return write_table(scored, table_out or work_dir(spark, "scored", preset_name, folder))


def frequency_author_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return line_classifier(spark, folder, "frequency")


def count_author_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return line_classifier(spark, folder, "count")


def unpadded_count_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return line_classifier(spark, folder, "unpadded_count")


def load_or_fit(spark: SparkSession, folder: str, preset_name: str = "frequency",
                path: str | None = None) -> PipelineModel:
    """The saved line classifier of a preset; fitted and saved first when none exists yet."""
    path = path or model_path(spark, folder, preset_name)
    if not path_exists(spark, path):
        line_classifier(spark, folder, preset_name, model_out=path)
    return PipelineModel.load(path)


def batch_score_articles(spark: SparkSession, folder: str, model_in: str | None = None,
                         table_out: str | None = None) -> DataFrame:
    """Scores the lines of current test articles with the saved frequency classifier.

    Columns: path, line_no, label, prediction, correct.
    """
    model = load_or_fit(spark, folder, "frequency", model_in)
    lines = A.scan_lines(Tables(spark, folder).article_files()).where(F.col("split") == "test")
    scored = score(model, lines, ["path", "line_no", "label"])
    return write_table(scored, table_out or work_dir(spark, "scored", "batch_test", folder))


def fit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """label, feature, weight: the frequency classifier's coefficients and intercepts."""
    frequency_author_classifier(spark, folder)
    model = PipelineModel.load(model_path(spark, folder, "frequency"))
    lr_model = next(s for s in model.stages if hasattr(s, "coefficientMatrix"))
    decode = next(s for s in model.stages if isinstance(s, IndexToString))
    vocab = next(s for s in model.stages if isinstance(s, CountVectorizerModel)).vocabulary
    coef = lr_model.coefficientMatrix.toArray()
    intercepts = lr_model.interceptVector.toArray()
    rows = []
    for i, key in enumerate(decode.getLabels()):
        rows += [(int(key), word, float(coef[i][j])) for j, word in enumerate(vocab)]
        rows.append((int(key), "intercept", float(intercepts[i])))
    return spark.createDataFrame(rows, "label int, feature string, weight double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """path, line_no, label, prediction, probability (of the predicted class) for every line."""
    model = load_or_fit(spark, folder, "frequency")
    lines = A.scan_lines(Tables(spark, folder).article_files())
    out = model.transform(lines)
    return out.select("path", "line_no", "label", "prediction",
                      F.array_max(vector_to_array("probability")).alias("probability"))


def classifier_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """label, prediction, n over held-out lines with a label."""
    scored = frequency_author_classifier(spark, folder)
    return (scored.where((F.col("split") == "test") & F.col("label").isNotNull())
            .groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n")))


def accuracy(scored: DataFrame, name: str) -> DataFrame:
    held_out = scored.where((F.col("split") == "test") & F.col("label").isNotNull())
    return held_out.agg(F.count(F.lit(1)).alias("n_test"),
                        F.count_if(F.col("correct")).alias("n_correct")).select(
        F.lit(name).alias("preset"), "n_test", "n_correct",
        F.coalesce(F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")),
                   F.lit(0.0)).alias("accuracy"))


def classifier_preset_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """preset, n_test, n_correct, accuracy for the three line classifiers."""
    parts = [accuracy(line_classifier(spark, folder, name), name) for name in PRESETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def document_author_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """One prediction per whole article: path, split, label, prediction, correct."""
    t = Tables(spark, folder)
    markers = t.markers(FREQUENCY_LIST)
    docs = A.scan_documents(t.article_files())
    scored = _fit_and_score(docs, markers, FREQUENCY_FEATURES, FREQUENCY_PRESET, ["path", "split", "label"],
                            work_dir(spark, "features", "document_frequency", folder),
                            model_path(spark, folder, "document_frequency"))
    return write_table(scored, work_dir(spark, "scored", "document_frequency", folder))


def profile_author_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """One smoothed marker profile per (split, label) group; fitted on labelled train groups.

    Columns: split, label, n_tokens, prediction, correct.
    """
    t = Tables(spark, folder)
    markers = t.markers(FREQUENCY_LIST)
    rows = scan_token_files(t.token_lines())
    groups = group_marker_counts(rows, markers, keys=["split", "label"])
    profiles = groups.select(
        "split", "label", "n_tokens",
        array_to_vector(profile_values(F.col("counts"), F.col("n_tokens"), len(markers))).alias("features"))
    profiles = write_table(profiles, work_dir(spark, "features", "profiles", folder))
    scoring, _, _ = fit_indexed(profiles.where(F.col("split") == "train"), PROFILE_PRESET)
    model = PipelineModel(stages=scoring)
    save_model(model, model_path(spark, folder, "profile"))
    scored = score(model, profiles, ["split", "label", "n_tokens"])
    return write_table(scored, work_dir(spark, "scored", "profile", folder))


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """label, label_index: training labels ranked from 0 in ascending numeric order."""
    lines = A.scan_lines(Tables(spark, folder).article_files())
    labels = (lines.where((F.col("split") == "train") & F.col("label").isNotNull())
              .select("label").distinct().withColumn("_label_key", label_key("label")))
    indexer = StringIndexer(inputCol="_label_key", outputCol="_label_index",
                            stringOrderType="alphabetAsc").fit(labels)
    return indexer.transform(labels).select("label", F.col("_label_index").cast("int").alias("label_index"))
