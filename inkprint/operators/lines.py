"""Per-line text operators and marker features over lines (path, line_no, split, label, text).

Most operators are projections or generators on a line and do not shuffle; the quantile,
outlier, tally and preview operators aggregate per author or split. Marker features are
arrays in marker order, expanded to (line, marker) rows where a long form is wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.functions import text as T
from inkprint.sources import articles as A


def lowercase_text(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line_no", T.lowercase("text").alias("text"))


def regex_tokenize(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line_no", T.regex_tokens("text").alias("tokens"))


def inverse_length(lines: DataFrame) -> DataFrame:
    """path, line_no, n_tokens, inv = 1 / n_tokens (0.0 without tokens)."""
    toks = lines.select("path", "line_no", T.regex_tokens("text").alias("tokens"))
    return toks.select("path", "line_no", F.size("tokens").cast("bigint").alias("n_tokens"),
                       T.inverse_length("tokens").alias("inv"))


def pad_markers(lines: DataFrame, markers: Sequence[str]) -> DataFrame:
    """path, line_no, padded: the lower-cased line, a space, then the markers."""
    return lines.select("path", "line_no", T.pad_text("text", markers).alias("padded"))


def token_rows(lines: DataFrame) -> DataFrame:
    """path, line_no, position (1-based), label, token: one row per token occurrence."""
    toks = lines.select("path", "line_no", "label", T.regex_tokens("text").alias("tokens"))
    return T.explode_rows(toks, ["path", "line_no", "label"], F.col("tokens"), "pos", "token").select(
        "path", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "label", "token")


def with_marker_counts(lines: DataFrame, markers: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Adds n_tokens and counts (array<bigint>, one per marker) to the kept columns."""
    toks = lines.select("path", "line_no", *keep, T.regex_tokens("text").alias("tokens"))
    return toks.select("path", "line_no", *keep,
                       F.size("tokens").cast("bigint").alias("n_tokens"),
                       T.word_counts("tokens", markers).alias("counts"))


def counted_lines(deliveries: DataFrame, markers: Sequence[str]) -> DataFrame:
    """path, line_no, split, label, n_tokens, counts: the marker counts of every line of the
    current readable files. Lines are counted where their file is read; its text is not moved."""
    lines = F.when(A.read_reason().isNull(), T.split_lines(T.decode_utf8("content")))
    counts = F.transform(F.transform(lines, lambda line: T.regex_tokens(line)), lambda tokens: F.struct(
        F.size(tokens).cast("bigint").alias("n_tokens"), T.word_counts(tokens, markers).alias("counts")))
    files = A.with_path_parts(A.newest_results(deliveries, lines=counts))
    return T.explode_rows(files, ["path", "split", "label"], F.col("lines"), "pos", "line").select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "split", "label", "line.n_tokens", "line.counts")


def smoothed(counts: Column, n: Column, k: int, add: float = 1.0, pad_total: bool = True) -> Column:
    """(c + add) / (n + k) per count, or (c + add) / n when pad_total is False."""
    denom = (n + F.lit(k)) if pad_total else n
    return F.transform(counts, lambda c: (c + F.lit(add)).cast("double") / denom.cast("double"))


def shares(counts: Column, n: Column) -> Column:
    """c / n per count, 0.0 when n = 0."""
    return F.transform(counts, lambda c: F.coalesce(
        F.try_divide(c.cast("double"), n.cast("double")), F.lit(0.0)))


def _long_form(df: DataFrame, keys: Sequence[str], values: str, words: Sequence[str],
               value_name: str, word_name: str = "marker", with_index: bool = False) -> DataFrame:
    vocab = F.array(*[F.lit(w) for w in words])
    exploded = T.explode_rows(df, list(keys), F.col(values), "_i", value_name)
    cols = [*keys]
    if with_index:
        cols.append(F.col("_i").cast("int").alias("index"))
    cols += [F.element_at(vocab, F.col("_i") + 1).alias(word_name), value_name]
    return exploded.select(*cols)


def marker_counts(counted: DataFrame, markers: Sequence[str]) -> DataFrame:
    """path, line_no, marker, c: every counted line times every marker, zeros included."""
    return _long_form(counted, ["path", "line_no"], "counts", markers, "c")


def marker_frequencies(counted: DataFrame, markers: Sequence[str], word_name: str = "marker",
                       with_index: bool = False) -> DataFrame:
    """path, line_no, marker, value = c / N (0.0 for a line without tokens)."""
    counted = counted.select("path", "line_no", shares(F.col("counts"), F.col("n_tokens")).alias("values"))
    return _long_form(counted, ["path", "line_no"], "values", markers, "value",
                      word_name=word_name, with_index=with_index)


def feature_report(lines: DataFrame, markers: Sequence[str], head_chars: int = 10) -> DataFrame:
    """path, line_no, head (first characters, lower-cased), features ((c+1)/(N+K) per marker)."""
    counted = with_marker_counts(lines, markers, keep=["text"])
    return counted.select(
        "path", "line_no",
        F.substring(F.lower("text"), 1, head_chars).alias("head"),
        smoothed(F.col("counts"), F.col("n_tokens"), len(markers)).alias("features"))


def marker_share() -> Column:
    """Share of a counted line's tokens that are markers; null for a line without tokens."""
    hits = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, c: total + c)
    return F.try_divide(hits.cast("double"), F.col("n_tokens").cast("double"))


def marker_rate_quantiles(counted: DataFrame, levels: Sequence[float] = (0.25, 0.5, 0.75),
                          accuracy: int = 10_000) -> DataFrame:
    """label, n_lines, q25, q50, q75: quantiles of each author's per-line marker share.

    Only counted lines with tokens matter. percentile_approx keeps a bounded summary per task
    and merges them, with rank error about 1/accuracy.
    """
    rates = counted.where("n_tokens > 0").select("label", marker_share().alias("rate"))
    q = F.percentile_approx("rate", list(levels), accuracy)
    agg = rates.groupBy("label").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"))
    names = [f"q{int(round(p * 100))}" for p in levels]
    return agg.select("label", "n_lines", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def marker_share_outliers(counted: DataFrame, fence: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Lines whose marker share lies outside their author's fences q25 - fence*IQR and
    q75 + fence*IQR: candidates for misattributed or co-written passages.

    Columns: path, line_no, label, n_tokens, share, low, high. Only lines with tokens and
    a label count. The quartiles are one small row per author, joined back by label.
    """
    rated = counted.where("n_tokens > 0 AND label IS NOT NULL").select(
        "path", "line_no", "label", "n_tokens", marker_share().alias("share"))
    q = rated.groupBy("label").agg(F.percentile_approx("share", [0.25, 0.75], accuracy).alias("_q"))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    fences = q.select("label", (F.col("_q")[0] - F.lit(fence) * iqr).alias("low"),
                      (F.col("_q")[1] + F.lit(fence) * iqr).alias("high"))
    return (rated.join(fences, "label")
            .where((F.col("share") < F.col("low")) | (F.col("share") > F.col("high")))
            .select("path", "line_no", "label", "n_tokens", "share", "low", "high"))


def flag_correct(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Adds correct = (prediction = label); null when the label is null. True means right."""
    return scored.withColumn("correct", F.col(prediction) == F.col(label))


def correctness_tally(flagged: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """split, correct, n: the number of lines per outcome (true, false or null)."""
    return flagged.groupBy(*by, "correct").agg(F.count(F.lit(1)).alias("n"))


def stand_in_prediction(lines: DataFrame, classes: int = 24) -> DataFrame:
    """A fixed rule instead of a model, for checking the scoring plumbing:
    prediction = 1 + (N mod classes), N the line's token count."""
    return lines.withColumn(
        "prediction", (F.lit(1) + F.pmod(F.size(T.regex_tokens("text")), F.lit(classes))).cast("int"))


def preview(lines: DataFrame, n: int = 20, chars: int = 20) -> DataFrame:
    """The first n lines by path then line_no, text cut to `chars` characters."""
    return (lines.select("path", "line_no", F.substring("text", 1, chars).alias("text"))
            .orderBy("path", "line_no").limit(n))
