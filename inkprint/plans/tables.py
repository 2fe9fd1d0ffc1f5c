"""Access to a folder of input tables, each stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkprint.sources.articles import read_article_files
from inkprint.sources.markers import marker_words, read_marker_lists
from inkprint.sources.token_files import read_token_lines


class Tables:
    """The corpus tables of one folder: article_files, token_lines, lexicon, marker_lists."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def article_files(self) -> DataFrame:
        return read_article_files(self.spark, self.path("article_files"))

    def token_lines(self) -> DataFrame:
        return read_token_lines(self.spark, self.path("token_lines"))

    def lexicon(self) -> DataFrame:
        return self.spark.read.parquet(self.path("lexicon")).select("form", "lemma", "priority")

    def marker_lists(self) -> DataFrame:
        return read_marker_lists(self.spark, self.path("marker_lists"))

    def markers(self, list_name: str) -> list[str]:
        return marker_words(self.marker_lists(), list_name)
