"""Per-group marker profiles from token rows.

A profile needs, per group, its row count N and the count c of each marker. Both come
from one scan and two small aggregations: rows are first reduced to (group, marker or
'other') counts with map-side partial aggregation, then folded per group. No group's
tokens are ever gathered in one place, so an author with a third of the corpus costs
no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkprint.functions import text as T
from inkprint.session import checkpoint_root


def group_marker_counts(rows: DataFrame, markers: Sequence[str],
                        keys: Sequence[str] = ("label",)) -> DataFrame:
    """keys..., n_tokens, counts (array<bigint> in marker order)."""
    keys = list(keys)
    vocab = F.array(*[F.lit(m) for m in markers])
    hit = F.when(F.col("token").isin(list(markers)), F.col("token"))
    partial = rows.groupBy(*keys, hit.alias("_marker")).agg(F.count(F.lit(1)).alias("_n"))
    folded = partial.groupBy(*keys).agg(
        F.sum("_n").alias("n_tokens"),
        F.map_from_entries(F.collect_list(
            F.when(F.col("_marker").isNotNull(), F.struct("_marker", "_n")))).alias("_hits"))
    return folded.select(
        *keys, "n_tokens",
        F.transform(vocab, lambda m: F.coalesce(F.col("_hits")[m], F.lit(0)).cast("bigint")).alias("counts"))


def profile_values(counts: Column, n: Column, k: int, offset: bool = False) -> Column:
    """(c + 1) / (N + k), or (c + 1) / N with offset=True, as array<double>."""
    denom = n if offset else n + F.lit(k)
    return F.transform(counts, lambda c: (c + 1).cast("double") / denom.cast("double"))


def author_profiles(rows: DataFrame, markers: Sequence[str], offset: bool = False,
                    keys: Sequence[str] = ("label",)) -> DataFrame:
    """keys..., marker, value: one row per group and marker.

    value = (c + 1) / (N + K); with offset=True, (c + 1) / N (the unpadded total).
    """
    keys = list(keys)
    vocab = F.array(*[F.lit(m) for m in markers])
    counted = group_marker_counts(rows, markers, keys)
    vals = counted.select(*keys, profile_values(F.col("counts"), F.col("n_tokens"), len(markers),
                                                offset).alias("values"))
    return T.explode_rows(vals, keys, F.col("values"), "_i", "value").select(
        *keys, F.element_at(vocab, F.col("_i") + 1).alias("marker"), "value")


def delta_ranking(texts: DataFrame, authors: DataFrame, markers: Sequence[str], block: int = 256) -> DataFrame:
    """Every author as a candidate for each text by Burrows's Delta, nearest first.

    Both tables hold token rows: `texts` with path and label, `authors` with a label. Columns:
    path, label (the text's own), rank, candidate, distance: the mean over the markers of the
    difference between the text's and the candidate's share, in units of the marker's spread
    over the authors. Equal distances rank by candidate. Markers that all authors use alike
    say nothing and are left out; when none is left there are no rows.

    The result pairs every text with every author, so authors are joined in blocks of a fixed
    size: a text is sent once per block and not once per author. The authors' shares, one row
    each, are stored first, since both the spreads and the distances need them.
    """
    def with_shares(rows: DataFrame, *keys: str) -> DataFrame:
        share = F.transform("counts", lambda c: c.cast("double") / F.col("n_tokens").cast("double"))
        return group_marker_counts(rows, markers, keys).select(*keys, share.alias("shares"))

    checkpoint_root(authors.sparkSession)  # names the folder for checkpoint()
    known = with_shares(authors.where(F.col("label").isNotNull()), "label").checkpoint()
    per_marker = T.explode_rows(known, ["label"], F.col("shares"), "i", "share").groupBy("i").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_pop("share").alias("spread"), F.min("share").alias("low"),
        F.max("share").alias("high")).collect()  # at most one row per marker
    spreads = {r["i"]: r["spread"] for r in per_marker if r["low"] < r["high"]}
    blocks = max((-(-r["n"] // block) for r in per_marker), default=1)
    in_blocks = known.groupBy(F.pmod(F.xxhash64("label"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.collect_list(F.struct(F.col("label").alias("candidate"), F.col("shares").alias("known"))).alias("candidates"))
    pairs = (with_shares(texts, "path", "label")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(in_blocks, "block")
             .select("path", "label", "shares", F.explode("candidates").alias("c"))
             .select("path", "label", "shares", "c.candidate", "c.known"))
    apart = [F.abs(F.col("shares")[i] - F.col("known")[i]) / F.lit(s) for i, s in sorted(spreads.items())]
    distance = F.round(sum(apart, F.lit(0.0)) / F.lit(max(len(apart), 1)), 9)
    nearest = Window.partitionBy("path").orderBy("distance", "candidate")
    return (pairs.where(F.lit(bool(apart))).withColumn("distance", distance)
            .select("path", "label", F.row_number().over(nearest).alias("rank"), "candidate", "distance"))
