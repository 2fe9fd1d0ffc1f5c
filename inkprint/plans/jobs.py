"""Ready-made jobs over a folder of corpus tables.

Each job takes a SparkSession and the folder holding article_files, token_lines, lexicon
and marker_lists (as `<name>.parquet`) and returns a DataFrame. Parameters default to the
project's word lists and thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.config import (CUSTOM_LIST, FREQUENCY_LIST, HASH_BUCKETS,
                             TERM_REPORT_LIST)
from inkprint.functions import text as T
from inkprint.operators import lines as L
from inkprint.operators import overlap
from inkprint.operators import profiles as P
from inkprint.operators import terms as M
from inkprint.plans.tables import Tables
from inkprint.plans.classify import write_table
from inkprint.session import work_dir
from inkprint.sources import articles as A
from inkprint.sources.markers import marker_vocabulary as _vocabulary
from inkprint.sources.token_files import scan_token_files as _token_rows


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return A.scan_lines(Tables(spark, folder).article_files())


def _counted(spark: SparkSession, folder: str, markers: list[str]) -> DataFrame:
    return L.counted_lines(Tables(spark, folder).article_files(), markers)


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return _token_rows(Tables(spark, folder).token_lines())


def _markers(spark: SparkSession, folder: str, list_name: str = FREQUENCY_LIST) -> list[str]:
    return Tables(spark, folder).markers(list_name)


# ---------------------------------------------------------------- sources

def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _lines(spark, folder)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    return A.scan_documents(Tables(spark, folder).article_files())


def scan_token_files(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, folder)


def marker_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return _vocabulary(Tables(spark, folder).marker_lists())


def label_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """path, corpus ('raw' or 'tokens'), split, name, label for every distinct path."""
    t = Tables(spark, folder)
    paths = (t.article_files().select("path", F.lit("raw").alias("corpus"))
             .unionByName(t.token_lines().select("path", F.lit("tokens").alias("corpus")))
             .distinct())
    return paths.select("path", "corpus", T.folder_name("path").alias("split"),
                        T.base_name("path").alias("name"), T.label_from_name("path").alias("label"))


def load_train_test(spark: SparkSession, folder: str, markers_list: str = FREQUENCY_LIST) -> DataFrame:
    """split, path, line_no, label, sentence: train and test lines, lower-cased and padded."""
    markers = _markers(spark, folder, markers_list)
    lines = _lines(spark, folder).where(F.col("split").isin("train", "test"))
    return lines.select("split", "path", "line_no", "label", T.pad_text("text", markers).alias("sentence"))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.preview(_lines(spark, folder))


# ---------------------------------------------------------------- line operators

def lowercase_text(spark: SparkSession, folder: str) -> DataFrame:
    return L.lowercase_text(_lines(spark, folder))


def regex_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return L.regex_tokenize(_lines(spark, folder))


def inverse_length(spark: SparkSession, folder: str) -> DataFrame:
    return L.inverse_length(_lines(spark, folder))


def pad_markers(spark: SparkSession, folder: str) -> DataFrame:
    return L.pad_markers(_lines(spark, folder), _markers(spark, folder))


def token_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.token_rows(_lines(spark, folder))


def marker_counts(spark: SparkSession, folder: str) -> DataFrame:
    markers = _markers(spark, folder)
    return L.marker_counts(_counted(spark, folder, markers), markers)


def marker_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    markers = _markers(spark, folder)
    return L.marker_frequencies(_counted(spark, folder, markers), markers)


def custom_marker_stage(spark: SparkSession, folder: str, list_name: str = CUSTOM_LIST) -> DataFrame:
    """Frequency features for any named list: path, line_no, index, word, value = c / N."""
    words = _markers(spark, folder, list_name)
    return L.marker_frequencies(_counted(spark, folder, words), words, word_name="word", with_index=True)


def feature_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes a CSV report (path, line_no, head, features joined by ';') and returns the rows."""
    report = write_table(L.feature_report(_lines(spark, folder), _markers(spark, folder)),
                         work_dir(spark, "reports", "feature_rows", folder))
    out = out or work_dir(spark, "reports", "feature_report", folder)
    (report.select("path", "line_no", "head",
                   F.array_join(F.transform("features", lambda v: v.cast("string")), ";").alias("features"))
     .write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    return report


def flag_correct(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a rule-based stand-in prediction and the correct flag."""
    lines = L.stand_in_prediction(_lines(spark, folder))
    return L.flag_correct(lines).select("path", "line_no", "split", "label", "prediction", "correct")


def correctness_tally(spark: SparkSession, folder: str) -> DataFrame:
    return L.correctness_tally(flag_correct(spark, folder))


def approx_marker_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return L.marker_rate_quantiles(_counted(spark, folder, _markers(spark, folder)))


def author_marker_outliers(spark: SparkSession, folder: str, fence: float = 1.5) -> DataFrame:
    """Lines whose marker share is far outside their author's usual range."""
    return L.marker_share_outliers(_counted(spark, folder, _markers(spark, folder)), fence)


def train_test_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each test article already stands in labelled training articles, since
    reprinted passages make the classifiers look better than they are."""
    docs = A.scan_documents(Tables(spark, folder).article_files())
    return overlap.shared_runs(docs.where(F.col("split") == "test"),
                               docs.where((F.col("split") == "train") & F.col("label").isNotNull()))


def label_text_concat(spark: SparkSession, folder: str) -> DataFrame:
    return M.label_text_concat(_lines(spark, folder))


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """split, label, n_files, n_rejected, n_bytes, n_lines, n_tokens over current files."""
    ok = A.read_reason().isNull()
    text = F.when(ok, T.decode_utf8("content"))
    per_file = A.with_path_parts(A.newest_results(
        Tables(spark, folder).article_files(), ok=ok, bytes=F.when(ok, T.byte_count("content")),
        lines=F.when(ok, F.size(T.split_lines(text))), tokens=F.when(ok, F.size(T.regex_tokens(text)))))
    return per_file.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(~F.col("ok")).alias("n_rejected"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("n_tokens"))


# ---------------------------------------------------------------- token-row operators

def filter_markers(spark: SparkSession, folder: str) -> DataFrame:
    return M.filter_markers(_rows(spark, folder), _markers(spark, folder, TERM_REPORT_LIST))


def filter_label(spark: SparkSession, folder: str, label: int = 7) -> DataFrame:
    return M.filter_label(_rows(spark, folder), label)


def filter_short_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return M.filter_short_tokens(_rows(spark, folder))


def label_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    return M.label_token_totals(_rows(spark, folder))


def label_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.label_term_counts(_rows(spark, folder))


def filter_frequent_terms(spark: SparkSession, folder: str, threshold: int = 10) -> DataFrame:
    return M.filter_frequent_terms(M.label_term_counts(_rows(spark, folder)), threshold)


def marker_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return M.marker_term_frequency(_rows(spark, folder), _markers(spark, folder, TERM_REPORT_LIST))


def marker_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.marker_frequency_report(_rows(spark, folder), _markers(spark, folder, TERM_REPORT_LIST))


def frequent_term_report(spark: SparkSession, folder: str, threshold: int = 10) -> DataFrame:
    return M.frequent_term_report(_rows(spark, folder), threshold)


def distinctive_author_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty terms that most set each author apart: candidates for new marker lists."""
    return M.distinctive_terms(_rows(spark, folder))


def label_token_bags(spark: SparkSession, folder: str) -> DataFrame:
    return M.label_token_bags(_rows(spark, folder))


def label_token_concat(spark: SparkSession, folder: str) -> DataFrame:
    return M.label_token_concat(_rows(spark, folder))


def label_token_positions(spark: SparkSession, folder: str) -> DataFrame:
    return M.label_token_positions(_rows(spark, folder))


def join_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return M.join_tokens(_rows(spark, folder))


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.hashed_term_counts(_rows(spark, folder), HASH_BUCKETS)


def approx_author_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    return M.approx_vocabulary_size(_rows(spark, folder))


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    return M.frequent_terms(_rows(spark, folder))


def author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.author_profiles(_rows(spark, folder), _markers(spark, folder))


def author_profiles_offset(spark: SparkSession, folder: str) -> DataFrame:
    return P.author_profiles(_rows(spark, folder), _markers(spark, folder), offset=True)


def delta_author_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All authors of the training files, ranked for each test file by the distance of styles."""
    rows = _rows(spark, folder)
    return P.delta_ranking(rows.where(F.col("split") == "test"), rows.where(F.col("split") == "train"),
                           _markers(spark, folder))


def _utc_month(ts: str):
    """Start of the calendar month in UTC, whatever the session's time zone."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(ts).cast("timestamp_ntz"))
    return F.make_timestamp_ntz(F.year(utc), F.month(utc), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def marker_share_by_month(spark: SparkSession, folder: str, list_name: str = FREQUENCY_LIST) -> DataFrame:
    """label, month, n_files, n_tokens, n_markers, share: how much of each author's writing
    is marker words, per calendar month (UTC) of the files' last modification, to follow an
    author's style over time. Current readable files only; share is 0.0 without tokens."""
    markers = _markers(spark, folder, list_name)
    vocab = F.array(*[F.lit(m) for m in markers])
    tokens = F.when(A.read_reason().isNull(), T.regex_tokens(T.decode_utf8("content")))
    sizes = F.transform(F.array(tokens), lambda t: F.struct(
        F.size(t).alias("n"), F.size(F.filter(t, lambda w: F.array_contains(vocab, w))).alias("m")))[0]
    files = A.with_path_parts(A.newest_results(Tables(spark, folder).article_files(), readable=A.read_reason().isNull(), sizes=sizes))
    per_file = files.where("readable").select("label", _utc_month("modified").alias("month"), "sizes.n", "sizes.m")
    return (per_file.groupBy("label", "month")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").cast("bigint").alias("n_tokens"),
                 F.sum("m").cast("bigint").alias("n_markers"))
            .withColumn("share", F.coalesce(F.try_divide(F.col("n_markers").cast("double"),
                                                         F.col("n_tokens").cast("double")), F.lit(0.0))))
