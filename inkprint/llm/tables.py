"""Helpers the operators share: byte words, stored intermediate tables, connected components."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.session import checkpoint_root, work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: A-Z lower-cased, cut at ASCII white space; none for null."""
    return text.lower().split() if text else []


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo `divisor`: a fixed split into folds."""
    return F.crc32(F.col(column).cast("string")) % divisor


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df` written once to a new folder of the shared work folder and read back.

    Later steps start from these files, so a lost executor costs only its own tasks, and what
    was shuffled to make them leaves the disks at once.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", name, uuid4().hex)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    `edges` has long columns `a` and `b`; self-links and repeated links are allowed. Returns
    `node` and `component`, its smallest reachable node, for every node with a link to
    another; nulls link nothing and an empty table gives no rows.

    Each pass merges every node into the neighbour that comes first in an order shuffled
    anew for that pass, which shrinks long chains as fast as dense groups.
    """
    checkpoint_root(edges.sparkSession)  # names the folder for checkpoint()
    edges = edges.select("a", "b").filter("a <> b").distinct().checkpoint()
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        turn = F.lit(len(merges))
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64("b", turn).alias("order"), F.col("b").alias("into")))
        into = both.groupBy(F.col("a").alias("node")).agg(first.alias("m")).select(
            "node", F.when(F.col("m.order") < F.xxhash64("node", turn), F.col("m.into"))
            .otherwise(F.col("node")).alias("into")).checkpoint()
        merges.append(into)
        edges = (edges.join(into.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
                 .join(into.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
                 .select(F.col("x").alias("a"), F.col("y").alias("b"))
                 .filter("a <> b").distinct().checkpoint())
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = merges.pop()
    while merges:  # from the last merge back to the first, each node follows its successor
        later = roots.select(F.col("node").alias("into"), F.col("into").alias("last"))
        roots = merges.pop().join(later, "into", "left").select(
            "node", F.coalesce("last", "into").alias("into"))
    roots = roots.checkpoint()
    smallest = roots.groupBy("into").agg(F.min("node").alias("component"))
    return roots.join(smallest, "into").select("node", "component")
