"""Readers for folders of plain files: whole articles, or tokenized files of one token a line.

They give the same columns as the stored tables, so every job can run on a folder. Paths are
relative to the folder and spelt as on disk. A missing folder raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.config import LINE_BREAK
from inkprint.functions import text as T
from inkprint.sources.articles import with_path_parts
from inkprint.sources.files import read_files


def read_article_folder(spark: SparkSession, folder: str) -> DataFrame:
    """path, content, length, modified, ingested: every file below `folder`, empty ones included.

    `content` holds a file's bytes unchanged; `ingested` is the time of reading.
    """
    return read_files(spark, folder).select(
        "path", "content", F.octet_length("content").cast("bigint").alias("length"), "modified",
        F.current_timestamp().alias("ingested"))


def read_token_folder(spark: SparkSession, folder: str) -> DataFrame:
    """path, line_no, split, label, token: one row per line of every file below `folder`.

    Lines end at LF, CRLF or a lone CR and are kept unchanged, empty ones included; an empty
    file has none.
    """
    files = read_files(spark, folder).where(F.octet_length("content") > 0).select(
        "path", F.regexp_replace(F.col("content").cast("string"), f"({LINE_BREAK})\\z", "").alias("text"))
    lines = T.explode_rows(files, ["path"], F.split("text", LINE_BREAK, -1), "pos", "token")
    rows = lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "token")
    return with_path_parts(rows).select("path", "line_no", "split", "label", "token")
