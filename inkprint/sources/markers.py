"""Named marker-word lists: cleaning them into vocabularies and reading one as model state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkprint.config import FREQUENCY_LIST


def read_marker_lists(spark: SparkSession, path: str) -> DataFrame:
    """Marker lists stored as Parquet at `path`: list_name, position, word."""
    return spark.read.parquet(path).select("list_name", "position", "word")


def marker_vocabulary(marker_lists: DataFrame) -> DataFrame:
    """Each list as a clean vocabulary: words in position order, white space trimmed at both
    ends, lower-cased, empty words and later repeats dropped, indexed from 0.

    Columns: list_name, index, word.
    """
    cleaned = marker_lists.select(
        "list_name", "position",
        F.lower(F.regexp_replace("word", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")).alias("word"))
    first = (cleaned.where(F.col("word") != "")
             .groupBy("list_name", "word").agg(F.min("position").alias("first_position")))
    w = Window.partitionBy("list_name").orderBy("first_position", "word")
    return first.select("list_name", (F.row_number().over(w) - 1).cast("int").alias("index"), "word")


def marker_words(marker_lists: DataFrame, list_name: str = FREQUENCY_LIST) -> list[str]:
    """The clean words of one list, in order, as a Python list.

    A marker list is the feature list of a model, of the same size for any corpus, so it is
    read to the driver.
    """
    vocab = (marker_vocabulary(marker_lists.where(F.col("list_name") == list_name))
             .orderBy("index").collect())
    if not vocab:
        raise ValueError(f"marker list {list_name!r} is empty or missing")
    return [r["word"] for r in vocab]
