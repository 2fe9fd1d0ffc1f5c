"""Per-author term statistics over token rows (path, line_no, split, label, token).

Counts use Spark's two-phase aggregation: each task pre-aggregates its rows and only the
partial counts are shuffled, so a prolific author or a very common word never sends all
of its rows to one task. A null label is a group of its own throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_markers(rows: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Rows whose token equals one of the markers exactly (case and spaces matter)."""
    return rows.where(F.col("token").isin(list(markers))).select("path", "line_no", "label", "token")


def filter_label(rows: DataFrame, label: int) -> DataFrame:
    """Rows of one author; a null label never matches."""
    return rows.where(F.col("label") == F.lit(label)).select("path", "line_no", "split", "token")


def filter_short_tokens(rows: DataFrame, min_chars: int = 2) -> DataFrame:
    """Rows whose token has at least `min_chars` code points; nothing is trimmed."""
    return rows.where(F.char_length("token") >= min_chars).select("path", "line_no", "token")


def label_token_totals(rows: DataFrame) -> DataFrame:
    """label, n_tokens: all rows per author."""
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_tokens"))


def label_term_counts(rows: DataFrame) -> DataFrame:
    """label, token, n: how often each author uses each term."""
    return rows.groupBy("label", "token").agg(F.count(F.lit(1)).alias("n"))


def filter_frequent_terms(term_counts: DataFrame, threshold: int = 10) -> DataFrame:
    """(label, token, n) rows with n strictly greater than the threshold."""
    return term_counts.where(F.col("n") > threshold)


def _with_totals(counts: DataFrame) -> DataFrame:
    """Adds `total`, the rows of each label, to complete counts (label, token, n)."""
    totals = counts.groupBy("label").agg(F.sum("n").alias("total"))
    return counts.join(totals, counts["label"].eqNullSafe(totals["label"])).drop(totals["label"])


def marker_term_frequency(rows: DataFrame, markers: Sequence[str]) -> DataFrame:
    """label, marker, n, total, freq = n / total, for markers the author uses.

    total counts all of the author's rows, markers or not. Both come from one pass that
    leaves a row per author.
    """
    words = list(dict.fromkeys(markers))
    per_label = rows.groupBy("label").agg(F.count(F.lit(1)).alias("total"), F.array(*[
        F.struct(F.lit(w).alias("marker"), F.count_if(F.col("token") == w).alias("n")) for w in words]).alias("_found"))
    return (per_label.select("label", "total", F.explode("_found").alias("_m")).where(F.col("_m.n") > 0)
            .select("label", "_m.marker", "_m.n", "total",
                    (F.col("_m.n").cast("double") / F.col("total").cast("double")).alias("freq")))


def marker_frequency_report(rows: DataFrame, markers: Sequence[str]) -> DataFrame:
    """label, total, markers: the author's marker entries (token, n, freq), sorted by token."""
    per_marker = marker_term_frequency(rows, markers)
    return (per_marker.groupBy("label", "total")
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("marker").alias("token"), "n", "freq"))).alias("markers"))
            .select("label", "total", "markers"))


def frequent_term_report(rows: DataFrame, threshold: int = 10) -> DataFrame:
    """token, label, n, total, freq for every term an author uses more than `threshold` times.

    Totals are taken before the filter; rows are sorted by token, then label (null first).
    """
    return (filter_frequent_terms(_with_totals(label_term_counts(rows)), threshold)
            .select("token", "label", "n", "total",
                    (F.col("n").cast("double") / F.col("total").cast("double")).alias("freq"))
            .orderBy(F.col("token").asc(), F.col("label").asc_nulls_first()))


def distinctive_terms(rows: DataFrame, top: int = 20) -> DataFrame:
    """label, rank, token, n, n_others, score: the terms that most set an author apart.

    A term qualifies if its share of the author's rows exceeds its share of all others'.
    `score` is the log-likelihood ratio of the two shares being different; equal scores rank
    by token. Rows without a label are left out, and a single author gives no rows.
    """
    counts = label_term_counts(rows.where(F.col("label").isNotNull()))
    everything = counts.agg(F.sum("n")).scalar()
    # a window over a term holds one row per author at most
    seen = _with_totals(counts).select(
        "label", "token", "n", (F.sum("n").over(Window.partitionBy("token")) - F.col("n")).alias("n_others"),
        F.col("total").cast("double").alias("own"), (everything - F.col("total")).cast("double").alias("others"))
    share = (F.col("n") + F.col("n_others")) / (F.col("own") + F.col("others"))
    score = 2 * (F.col("n") * F.ln(F.col("n") / (F.col("own") * share))
                 + F.when(F.col("n_others") > 0, F.col("n_others") * F.ln(
                     F.try_divide("n_others", F.col("others") * share))).otherwise(0.0))
    best = Window.partitionBy("label").orderBy(F.desc("score"), "token")
    return (seen.where(F.col("n") / F.col("own") > F.try_divide("n_others", "others"))
            .withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("label", "rank", "token", "n", "n_others", "score"))


def label_token_bags(rows: DataFrame) -> DataFrame:
    """label, tokens (every row's token, sorted by code point, repeats kept), n_tokens.

    The bag is built from (token, count) pairs, so the grouping step holds one entry per
    distinct term rather than one per row; the repeats are expanded only in the output.
    """
    counts = label_term_counts(rows)
    return (counts.groupBy("label")
            .agg(F.array_sort(F.collect_list(F.struct("token", "n"))).alias("pairs"),
                 F.sum("n").alias("n_tokens"))
            .select("label",
                    F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["token"], p["n"].cast("int"))))
                    .alias("tokens"),
                    "n_tokens"))


def file_token_lists(rows: DataFrame) -> DataFrame:
    """label, path, tokens: each file's tokens by line_no (equal line_no ordered by token)."""
    return (rows.groupBy("label", "path")
            .agg(F.array_sort(F.collect_list(F.struct("line_no", "token"))).alias("entries"))
            .select("label", "path", F.col("entries.token").alias("tokens")))


def label_token_concat(rows: DataFrame) -> DataFrame:
    """label, tokens, n_tokens: the author's files joined in path order into one sequence."""
    files = file_token_lists(rows)
    return (files.groupBy("label")
            .agg(F.array_sort(F.collect_list(F.struct("path", "tokens"))).alias("files"))
            .select("label", F.flatten("files.tokens").alias("tokens"))
            .withColumn("n_tokens", F.size("tokens").cast("bigint")))


def label_token_positions(rows: DataFrame) -> DataFrame:
    """label, position (from 0), token: the sequences of `label_token_concat` as rows.

    Tokens are numbered within their file and moved on by the tokens of the author's earlier
    files, so no task holds more than one file's tokens or an author's list of files.
    """
    earlier = Window.partitionBy("label").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("label", F.col("path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
             .select("file", F.sum("n").over(earlier).alias("before")))
    in_file = F.row_number().over(Window.partitionBy("path").orderBy("line_no", "token"))
    numbered = rows.select("label", "path", "token", in_file.alias("place"))
    # a null path comes first and so has nothing before it, as when it finds no file here
    return (numbered.join(files, numbered["path"] == files["file"], "left")
            .select("label", (F.coalesce("before", F.lit(0)) + F.col("place") - 1).alias("position"), "token"))


def join_tokens(rows: DataFrame) -> DataFrame:
    """path, n_lines, text: each token file rebuilt with one token per line."""
    return (rows.groupBy("path")
            .agg(F.array_sort(F.collect_list(F.struct("line_no", "token"))).alias("entries"))
            .select("path", F.size("entries").cast("bigint").alias("n_lines"),
                    F.array_join("entries.token", "\n").alias("text")))


def label_text_concat(lines: DataFrame) -> DataFrame:
    """label, n_lines, text: all of an author's lines joined by a space, by path then line_no."""
    return (lines.groupBy("label")
            .agg(F.array_sort(F.collect_list(F.struct("path", "line_no", "text"))).alias("entries"))
            .select("label", F.size("entries").cast("bigint").alias("n_lines"),
                    F.array_join("entries.text", " ").alias("text")))


def hashed_term_counts(rows: DataFrame, buckets: int = 20) -> DataFrame:
    """path, bucket, n: each file's terms counted in hashed buckets.

    The bucket of a term is the standard 32-bit MurmurHash3 (seed 42) of its UTF-8 bytes,
    taken modulo `buckets` into 0..buckets-1, exactly as Spark ML's HashingTF assigns
    feature indices; each distinct term of a file is hashed once, by HashingTF itself.
    """
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    one_hot = HashingTF(inputCol="_term", outputCol="_hashed", numFeatures=buckets).transform(
        rows.groupBy("path", "token").agg(F.count(F.lit(1)).alias("_times"))
        .select("path", "_times", F.array("token").alias("_term")))
    bucket = (F.array_position(vector_to_array("_hashed"), 1.0) - 1).cast("int")
    return one_hot.groupBy("path", bucket.alias("bucket")).agg(F.sum("_times").alias("n"))


def approx_vocabulary_size(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """label, n_tokens (exact), distinct_terms (HyperLogLog++ estimate, relative error `rsd`)."""
    return rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.approx_count_distinct("token", rsd).cast("double").alias("distinct_terms"))


def frequent_terms(rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """label, token, n_est, total: the terms making up at least `min_share` of an author's rows.

    Counts are exact (two-phase aggregation), so n_est is the true count.
    """
    return (_with_totals(label_term_counts(rows))
            .where(F.col("n").cast("double") >= F.lit(min_share) * F.col("total").cast("double"))
            .select("label", "token", F.col("n").alias("n_est"), "total"))
