"""Corpus ETL: check deliveries, tokenize and lemmatize articles, write per-document outputs.

Bad files are data, not failures: every check is a column expression, rejected files go to
a quarantine table with their reason, and the rest continue. Outputs are overwritten on a
rerun, so a job stopped half way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.functions import text as T
from inkprint.plans.tables import Tables
from inkprint.session import work_dir
from inkprint.sources import articles as A
from inkprint.sources.files import write_files
from inkprint.sources.folders import read_token_folder


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- checks

def check_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per distinct delivery: path, modified, ingested, bytes, status, reason,
    current.

    Every delivery is summarized where it is read (byte count, SHA-256 and 64-bit hash of
    the content, reason), so exact repeats are removed by comparing summaries and no file
    content is shuffled. `current` marks the newest version of each path (latest modified,
    then ingested, then content hash, as everywhere else); it is a per-path maximum,
    pre-aggregated on the map side and joined back by path, so a path delivered very often
    is spread by adaptive skew-join handling rather than sorted in one task.
    """
    reason = A.file_reason()
    summary = deliveries.select(
        "path", "length", "modified", "ingested",
        T.byte_count("content").alias("bytes"),
        F.sha2("content", 256).alias("_sha"),
        F.xxhash64("content").alias("_h"),
        reason.alias("reason")).distinct()
    version = F.struct("modified", "ingested", "_h")
    rows = summary.withColumn("_version", version)
    newest = rows.groupBy("path").agg(F.max("_version").alias("_newest"))
    return rows.join(newest, "path").select(
        "path", "modified", "ingested", "bytes",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        (F.col("_version") == F.col("_newest")).alias("current"))


def validate_article_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Checks every delivery; writes the rejected ones with their reason to
    `<out>/quarantine` and the accepted deliveries (with content) to `<out>/accepted`, and
    returns the report: path, modified, ingested, bytes, status, reason, current."""
    out = out or work_dir(spark, "etl", "validated", folder)
    deliveries = Tables(spark, folder).article_files()
    checked = write_table(check_deliveries(deliveries), f"{out}/checked")
    checked.where(F.col("status") == "rejected").write.mode("overwrite").parquet(f"{out}/quarantine")
    deliveries.where(A.file_reason().isNull()).write.mode("overwrite").parquet(f"{out}/accepted")
    return checked


# ---------------------------------------------------------------- tokens and lemmas

def word_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """path, tokens: word tokens of each current readable article."""
    docs = A.scan_documents(Tables(spark, folder).article_files())
    return docs.select("path", T.word_tokens("text").alias("tokens"))


def best_lemmas(lexicon: DataFrame) -> DataFrame:
    """form, lemma: per form, the non-null lemma of lowest priority, ties by smallest lemma."""
    return (lexicon.where(F.col("lemma").isNotNull())
            .groupBy("form").agg(F.min(F.struct("priority", "lemma")).alias("_best"))
            .select("form", F.col("_best.lemma").alias("lemma")))


def lemma_occurrences(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """path, label, pos, lemma: every lemmatization token of each document, replaced by its
    lemma when the lower-cased token is a known form."""
    forms = best_lemmas(lexicon)
    tokens = T.explode_rows(docs, ["path", "label"], T.lemma_tokens("text"), "pos", "token")
    joined = tokens.join(forms, F.lower(tokens["token"]) == forms["form"], "left")
    return joined.select("path", "label", "pos", F.coalesce("lemma", "token").alias("lemma"))


def _lemma_lists(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """path, lemmas for every document, an empty list when it has no token."""
    occ = lemma_occurrences(docs, lexicon)
    lists = (occ.groupBy("path")
             .agg(F.array_sort(F.collect_list(F.struct("pos", "lemma"))).alias("_entries"))
             .select("path", F.col("_entries.lemma").alias("lemmas")))
    return (docs.select("path").join(lists, "path", "left")
            .select("path", F.coalesce("lemmas", F.array().cast("array<string>")).alias("lemmas")))


def lemmatize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """path, lemmas: each current readable article's tokens replaced by their lemmas."""
    t = Tables(spark, folder)
    return _lemma_lists(A.scan_documents(t.article_files()), t.lexicon())


def author_lemma_counts(spark: SparkSession, folder: str) -> DataFrame:
    """label, lemma, n: lemma uses per author, lemmas with at least one letter."""
    t = Tables(spark, folder)
    occ = lemma_occurrences(A.scan_documents(t.article_files()), t.lexicon())
    return (occ.where(F.col("lemma").rlike(r"\p{L}"))
            .groupBy("label", "lemma").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- per-document outputs

def write_documents(docs: DataFrame, column: str, out: str) -> None:
    """Writes each document's list `column` as a text file `<out>/files/<split>/<base name>`, one
    item per line. Replaces all earlier output in `out`; a document without an item has none."""
    write_files(docs.where(F.size(column) > 0).select(
        F.concat_ws("/", "split", T.base_name("path")).alias("path"),
        F.concat(F.array_join(column, "\n"), F.lit("\n")).alias("content")), out)


def read_documents(spark: SparkSession, out: str, prefix: str = "corpus/tokens") -> DataFrame:
    """Reads the files of write_documents back: path '<prefix>/<split>/<name>', line_no, token."""
    return read_token_folder(spark, f"{out}/files").select(
        F.concat_ws("/", F.lit(prefix), "path").alias("path"), "line_no", "token")


def write_token_table(docs: DataFrame, column: str, out: str, prefix: str = "corpus/tokens") -> None:
    """Writes each document's list as rows (path, line_no, token) of one Parquet table
    partitioned by split: the layout for very many documents, where one file for each would
    overwhelm the file system. Replaces all earlier output in `out`."""
    named = docs.select(
        F.concat_ws("/", F.lit(prefix), F.coalesce("split", F.lit("")), T.base_name("path")).alias("path"),
        F.coalesce("split", F.lit("")).alias("split"), column)
    (T.explode_rows(named, ["path", "split"], F.col(column), "_pos", "token")
     .select("path", (F.col("_pos") + 1).cast("int").alias("line_no"), "token", "split")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("split").parquet(out))


def write_token_files(spark: SparkSession, folder: str, out: str | None = None,
                      layout: str = "per_document") -> DataFrame:
    """Writes the word tokens of every current readable article and returns what was
    written, read back: path, line_no, token.

    layout 'per_document' writes each article as its own token file (one token per line);
    layout 'table' writes one Parquet table of token rows, partitioned by split.
    """
    out = out or work_dir(spark, "etl", "token_files", layout, folder)
    docs = A.scan_documents(Tables(spark, folder).article_files()).select(
        "path", "split", T.word_tokens("text").alias("tokens"))
    if layout == "table":
        write_token_table(docs, "tokens", out)
        return spark.read.parquet(out).select("path", "line_no", "token")
    if layout != "per_document":
        raise ValueError(f"unknown layout {layout!r}")
    write_documents(docs, "tokens", out)
    return read_documents(spark, out)


def _judged(deliveries: DataFrame) -> DataFrame:
    """Current version of every path with split, label, status, reason and decoded text."""
    files = A.with_path_parts(A.current_files(deliveries))
    return files.select(
        "path", "split", "label",
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        F.when(F.col("reason").isNull(), T.normalize_breaks(T.decode_utf8("content"))).alias("text"))


def corpus_tokenize_etl(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tokenizes every current article file; rejects go to `<out>/quarantine`, token files
    to `<out>/files`. Returns path, split, label, status, reason, tokens (null if rejected)."""
    out = out or work_dir(spark, "etl", "tokenized", folder)
    judged = _judged(Tables(spark, folder).article_files())
    result = judged.select("path", "split", "label", "status", "reason",
                           F.when(F.col("status") == "ok", T.word_tokens("text")).alias("tokens"))
    result = write_table(result, f"{out}/result")
    result.where(F.col("status") == "rejected").write.mode("overwrite").parquet(f"{out}/quarantine")
    write_documents(result.where(F.col("status") == "ok"), "tokens", f"{out}/files")
    return result


def corpus_lemmatize_etl(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lemmatizes every current article file; rejects go to `<out>/quarantine`, lemma files
    to `<out>/files`. Returns path, status, reason, lemmas (null if rejected)."""
    out = out or work_dir(spark, "etl", "lemmatized", folder)
    t = Tables(spark, folder)
    judged = _judged(t.article_files())
    ok = judged.where(F.col("status") == "ok")
    lists = _lemma_lists(ok.select("path", "label", "text"), t.lexicon())
    result = (judged.join(lists, "path", "left")
              .select("path", "split", "status", "reason", "lemmas"))
    result = write_table(result, f"{out}/result")
    result.where(F.col("status") == "rejected").write.mode("overwrite").parquet(f"{out}/quarantine")
    write_documents(result.where(F.col("status") == "ok"), "lemmas", f"{out}/files")
    return result.select("path", "status", "reason", "lemmas")
