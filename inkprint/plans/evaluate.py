"""Held-out accuracy of the frequency classifier over folds of whole files.

A file belongs with all its lines to one fold, so that no classifier is tested on lines of a
file it has learnt from. Features are written once; all fits and predictions start from them.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.config import FREQUENCY_LIST, FREQUENCY_PRESET, Preset
from inkprint.plans.classify import (FREQUENCY_FEATURES, fit_indexed, frequency_author_classifier, marker_featurizer,
                                     save_model, write_table)
from inkprint.plans.tables import Tables
from inkprint.session import work_dir
from inkprint.sources import articles as A

FOLDS = 5


def with_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Adds `fold`, from 1 to `folds`: the same for all rows of a path."""
    return rows.withColumn("fold", (F.pmod(F.xxhash64("path"), F.lit(folds)) + 1).cast("int"))


def _predicted(train: DataFrame, rows: DataFrame, preset: Preset) -> DataFrame:
    """`rows` with `correct`, whether a classifier fitted on `train` finds the label; with
    nothing to learn from, no row is correct."""
    if train.isEmpty():
        return rows.withColumn("correct", F.lit(False))
    scoring, _, _ = fit_indexed(train, preset)
    scored = PipelineModel(stages=scoring).transform(rows)
    return scored.select(*rows.columns, F.col("prediction").eqNullSafe(F.col("label")).alias("correct"))


def held_out_predictions(features: DataFrame, preset: Preset, folds: int = FOLDS) -> DataFrame:
    """path, fold, correct: every row predicted by a classifier fitted on the other folds.

    `features` has path, fold, label (not null) and features. The fits are submitted together,
    as each leaves most of a cluster idle between its many short steps.
    """
    @inheritable_thread_target(features.sparkSession)
    def one(fold: int) -> DataFrame:
        return _predicted(features.where(F.col("fold") != fold), features.where(F.col("fold") == fold), preset)

    with ThreadPool(folds) as pool:
        parts = pool.map(one, range(1, folds + 1))
    return reduce(DataFrame.unionAll, parts).select("path", "fold", "correct")


def _line_features(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, list]:
    """Written features of all labelled lines, with their folds, and the stages that made them."""
    t = Tables(spark, folder)
    featurizer = marker_featurizer(t.markers(FREQUENCY_LIST), FREQUENCY_FEATURES)
    lines = A.scan_lines(t.article_files()).where(F.col("label").isNotNull())
    features = with_folds(PipelineModel(stages=featurizer).transform(lines).select("path", "split", "label", "features"))
    return write_table(features.hint("rebalance"), work_dir(spark, "features", name, folder)), featurizer


def cross_validated_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """fold, n_files, n_lines, n_correct, accuracy: one row per fold, and one with a null fold
    for all of them together."""
    features, _ = _line_features(spark, folder, "cross_validation")
    per_file = held_out_predictions(features, FREQUENCY_PRESET).groupBy("fold", "path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("correct").alias("correct"))
    return (per_file.rollup("fold")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("lines").alias("n_lines"),
                 F.sum("correct").alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct").cast("double") / F.col("n_lines").cast("double")))


def classifier_parameter_search(spark: SparkSession, folder: str, regularizations: tuple[float, ...] = (0.01, 0.1),
                                mixings: tuple[float, ...] = (0.01, 0.1)) -> DataFrame:
    """regularization, mixing, n_lines, n_correct, chosen, test_accuracy: one row per setting.

    Settings are compared by cross-validation on the training files. The best one (at a tie,
    that with the larger regularization, then mixing) is fitted on all of them, saved, and
    tried on the labelled test lines.
    """
    features, featurizer = _line_features(spark, folder, "parameter_search")
    train, test = (features.where(F.col("split") == split) for split in ("train", "test"))
    schema = "regularization double, mixing double, n_lines long, n_correct long, chosen boolean, test_accuracy double"
    found = []
    for regularization, mixing in product(regularizations, mixings):
        preset = replace(FREQUENCY_PRESET, reg_param=regularization, elastic_net=mixing)
        tally = held_out_predictions(train, preset).agg(F.count(F.lit(1)), F.count_if("correct")).first()
        found.append((tally[1], regularization, mixing, tally[0]))
    if not found or not found[0][3]:
        return spark.createDataFrame([], schema)
    best = max(found)
    scoring, _, _ = fit_indexed(train, replace(FREQUENCY_PRESET, reg_param=best[1], elastic_net=best[2]))
    save_model(PipelineModel(stages=[*featurizer, *scoring]), work_dir(spark, "models", "parameter_search", folder))
    accuracy = PipelineModel(stages=scoring).transform(test).agg(
        F.avg(F.col("prediction").eqNullSafe(F.col("label")).cast("double"))).first()[0]
    return spark.createDataFrame([(regularization, mixing, lines, correct, setting == best,
                                   accuracy if setting == best else None)
                                  for setting in found for correct, regularization, mixing, lines in [setting]], schema)


def marker_importance(spark: SparkSession, folder: str, at_once: int = 4) -> DataFrame:
    """left_out, n_test, n_correct, accuracy_loss: what each marker adds to held-out accuracy.

    One row for the frequency classifier as it is (`left_out` null), and one for each marker
    with the classifier fitted again without that marker's feature. `accuracy_loss` is positive
    where the marker helps. Without labelled training lines there are no rows.
    """
    schema = "left_out string, n_test long, n_correct long, accuracy_loss double"
    t = Tables(spark, folder)
    labelled = F.col("label").isNotNull()
    if A.scan_lines(t.article_files()).where(labelled & (F.col("split") == "train")).isEmpty():
        return spark.createDataFrame([], schema)
    markers = t.markers(FREQUENCY_LIST)
    scored = frequency_author_classifier(spark, folder).where(labelled & (F.col("split") == "test"))
    n_test, n_all = scored.agg(F.count(F.lit(1)), F.count_if("correct")).first()
    features = spark.read.parquet(work_dir(spark, "features", "frequency", folder)).where(labelled)

    @inheritable_thread_target(spark)
    def correct_without(marker: int) -> int:
        rest = VectorSlicer(inputCol="features", outputCol="rest", indices=[i for i in range(len(markers)) if i != marker])
        rows = rest.transform(features).select("split", "label", F.col("rest").alias("features"))
        train, test = (rows.where(F.col("split") == split) for split in ("train", "test"))
        return _predicted(train, test, FREQUENCY_PRESET).agg(F.count_if("correct")).first()[0]

    with ThreadPool(at_once) as pool:
        found = [(None, n_all), *zip(markers, pool.map(correct_without, range(len(markers))))]
    return spark.createDataFrame([(marker, n_test, n, (n_all - n) / n_test if n_test else None) for marker, n in found], schema)
