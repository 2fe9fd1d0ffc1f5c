"""Tokenized files: one row per line of a token file, normally one word per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkprint.sources.articles import with_path_parts


def read_token_lines(spark: SparkSession, path: str) -> DataFrame:
    """Token lines stored as Parquet at `path`: path, line_no, token."""
    return spark.read.parquet(path).select("path", "line_no", "token")


def scan_token_files(token_lines: DataFrame) -> DataFrame:
    """Token rows: distinct rows of the token lines (a file read twice counts once), with
    split and label taken from the path. Tokens are kept exactly as stored.

    Columns: path, line_no, split, label, token. Rows are dealt to tasks by path, so that
    repeats meet without a table of all rows where they are read, and later steps that work
    file by file need not move the rows again.
    """
    rows = token_lines.select("path", "line_no", "token").repartition("path").distinct()
    return with_path_parts(rows).select("path", "line_no", "split", "label", "token")
