"""How much of some texts already stands in others, by runs of successive words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkprint.functions import text as T


def _runs(docs: DataFrame, size: int, keep: list[str]) -> DataFrame:
    """The kept columns and `run`, a digest of `size` successive tokens, for each such run;
    a text with fewer tokens gives one row with a null run."""
    tokens = docs.select(*keep, T.regex_tokens("text").alias("tokens"))
    # `tokens` is used twice here, so Spark works it out once per text and not per run
    runs = F.when(F.size("tokens") >= size, F.transform(
        F.sequence(F.lit(1), F.size("tokens") - size + 1), lambda i: F.slice("tokens", i, size)))
    # tokens hold no spaces, so joined runs are equal only if all their tokens are
    return (tokens.select(*keep, F.explode_outer(runs).alias("run"))
            .select(*keep, F.unhex(F.md5(F.array_join("run", " "))).alias("run")))


def shared_runs(docs: DataFrame, known: DataFrame, size: int = 5) -> DataFrame:
    """path, label, n_runs, n_shared, share: the runs of each of `docs` that occur in `known`.

    Repeated runs count each time; share is null for a text without a run. Only digests of
    runs are shuffled, and those of `known` are made distinct before that.
    """
    seen = _runs(known, size, []).where(F.col("run").isNotNull()).distinct().withColumn("seen", F.lit(True))
    return (_runs(docs, size, ["path", "label"]).join(seen, "run", "left")
            .groupBy("path", "label").agg(F.count("run").alias("n_runs"), F.count("seen").alias("n_shared"))
            .withColumn("share", F.try_divide(F.col("n_shared").cast("double"), F.col("n_runs").cast("double"))))
