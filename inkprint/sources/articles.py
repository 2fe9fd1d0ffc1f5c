"""Raw article files: deliveries, their current versions, checks, lines and whole texts.

A delivery row holds `path, content, length, modified, ingested`. A path can be delivered
many times; its current version is the one with the latest `modified`, then the latest
`ingested`. All selection is a window over `path` whose top-1 filter Spark applies on the
map side before the shuffle, so a path delivered very often costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkprint.functions import text as T

DELIVERY_COLUMNS = ["path", "content", "length", "modified", "ingested"]
DELIVERY_SCHEMA = "path string, content binary, length bigint, modified timestamp, ingested timestamp"

# Reasons in the order they are tested; the first that applies is reported.
UNREADABLE, TRUNCATED, INVALID_UTF8, EMPTY, NO_LABEL = (
    "unreadable", "truncated", "invalid_utf8", "empty", "no_label")


def read_article_files(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries stored as Parquet at `path`; a missing location raises."""
    return spark.read.parquet(path).select(*DELIVERY_COLUMNS)


def version_order(df: DataFrame | None = None) -> list[Column]:
    """Newest first: latest modified, then latest ingested, then a content hash so exact
    ties always resolve to the same row."""
    return [F.col("modified").desc(), F.col("ingested").desc(),
            F.xxhash64("content").desc_nulls_last(), F.col("length").desc_nulls_last()]


def newest_per_path(df: DataFrame, key: str = "path") -> DataFrame:
    """One row per key: its newest version."""
    w = Window.partitionBy(key).orderBy(*version_order())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def newest_results(deliveries: DataFrame, **results: Column) -> DataFrame:
    """One row per path, its newest version: `path`, `modified` and the named `results`.

    They are worked out from each delivery where it is read, so that only they are moved to find
    the newest version, and never the content.
    """
    computed = deliveries.select("path", "modified", "ingested", "length", F.xxhash64("content").alias("_hash"),
                                 *[column.alias(name) for name, column in results.items()])
    order = [F.desc("modified"), F.desc("ingested"), F.desc_nulls_last("_hash"), F.desc_nulls_last("length")]
    newest = computed.withColumn("_rank", F.row_number().over(Window.partitionBy("path").orderBy(*order)))
    return newest.where("_rank = 1").select("path", "modified", *results)


def read_reason(content: Column | str = "content", length: Column | str = "length") -> Column:
    """Why a delivery cannot be decoded: unreadable, truncated or invalid_utf8; else null."""
    content = F.col(content) if isinstance(content, str) else content
    length = F.col(length) if isinstance(length, str) else length
    return (F.when(content.isNull(), F.lit(UNREADABLE))
            .when(~T.byte_count(content).eqNullSafe(length), F.lit(TRUNCATED))
            .when(~T.is_utf8(content), F.lit(INVALID_UTF8)))


def file_reason(content: Column | str = "content", length: Column | str = "length",
                path: Column | str = "path") -> Column:
    """read_reason, then 'empty' for zero bytes and 'no_label' for a name without a label."""
    content = F.col(content) if isinstance(content, str) else content
    return F.coalesce(
        read_reason(content, length),
        F.when(T.byte_count(content) == 0, F.lit(EMPTY)),
        F.when(T.label_from_name(path).isNull(), F.lit(NO_LABEL)))


def with_path_parts(df: DataFrame, path: str = "path") -> DataFrame:
    """Adds split (parent folder) and label (leading number of the base name)."""
    return df.withColumn("split", T.folder_name(path)).withColumn("label", T.label_from_name(path))


def current_files(deliveries: DataFrame) -> DataFrame:
    """One row per path, its current version, with `bytes` and `reason` (null when readable)."""
    return (newest_per_path(deliveries)
            .withColumn("bytes", T.byte_count("content"))
            .withColumn("reason", read_reason()))


def readable_texts(deliveries: DataFrame) -> DataFrame:
    """Current readable files decoded: path, split, label, text (one leading BOM dropped)."""
    files = current_files(deliveries).where(F.col("reason").isNull())
    return with_path_parts(files.select("path", T.decode_utf8("content").alias("text")))


def scan_documents(deliveries: DataFrame) -> DataFrame:
    """One row per current readable file: path, split, label, text with breaks as LF."""
    return readable_texts(deliveries).select(
        "path", "split", "label", T.normalize_breaks("text").alias("text"))


def scan_lines(deliveries: DataFrame) -> DataFrame:
    """One row per line of each current readable file: path, line_no, split, label, text."""
    docs = readable_texts(deliveries)
    return T.explode_rows(docs, ["path", "split", "label"], T.split_lines("text"), "pos", "line").select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "split", "label",
        F.col("line").alias("text"))
