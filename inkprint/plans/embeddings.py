"""Word vectors from the company words keep, lookups and document vectors.

Each file is one sequence of tokens. For every term the tokens near it are counted in a fixed
number of hashed buckets; the shares of these buckets are then reduced to two or three
numbers along the directions in which terms differ most. The vocabulary stays a distributed
table: only sums over pairs of buckets reach the driver. All sums are taken over whole
numbers, so a seed and an input give the same vectors however the work is divided.

Document features are means of word vectors: words are counted per document first, then
joined with the vector table and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkprint.config import EMBEDDING_PRESET, PROBE_LIST
from inkprint.functions import text as T
from inkprint.plans.classify import fit_indexed, save_model, score, write_table
from inkprint.plans.tables import Tables
from inkprint.session import work_dir
from inkprint.sources import articles as A
from inkprint.sources.markers import marker_vocabulary
from inkprint.sources.token_files import scan_token_files

DEFAULT_SEED = 1
REACH = 2  # tokens on either side that count as near
BUCKETS = 32
UNIT = 100  # shares of buckets are kept as hundredths


def _near_buckets(rows: DataFrame, seed: int) -> DataFrame:
    """model, word, near, n: per model and term, the square roots of its neighbours' shares of
    each bucket in hundredths, and how often the term occurs. Each file is in one model."""
    bucket = F.pmod(F.xxhash64("token", F.lit(seed)), F.lit(BUCKETS)).cast("int")
    order = Window.partitionBy("path").orderBy("pos", "token")
    near = F.array(*[f("bucket", k).over(order) for k in range(1, REACH + 1) for f in (F.lag, F.lead)])
    pairs = (rows.select("model", "path", "pos", "token", bucket.alias("bucket"))
             .select("model", F.col("token").alias("word"), near.alias("near"))
             .select("model", "word", F.explode("near").alias("bucket")))
    counts = pairs.groupBy("model", "word").agg(
        (F.count(F.lit(1)) / (2 * REACH)).cast("long").alias("n"), F.greatest(F.count("bucket"), F.lit(1)).alias("_all"),
        F.array(*[F.count_if(F.col("bucket") == b) for b in range(BUCKETS)]).alias("_counts"))
    return counts.select("model", "word", "n", F.transform(
        "_counts", lambda c: F.round(UNIT * F.sqrt(c / F.col("_all"))).cast("long")).alias("near"))


def _main_directions(terms: DataFrame, size: int) -> dict[str, np.ndarray]:
    """Per model, the `size` directions along which the terms' buckets vary most, as columns."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models = np.array(batch.column("model").to_pylist())
            near = np.array(batch.column("near").to_pylist(), np.int64).reshape(-1, BUCKETS)
            for model in np.unique(models):
                of = models == model
                x = np.c_[np.ones(of.sum(), np.int64), near[of]]
                total = (x * batch.column("n").to_numpy()[of, None]).T @ x
                i, j = np.indices(total.shape)
                yield pa.RecordBatch.from_pydict({"model": [str(model)] * total.size, "i": i.ravel(), "j": j.ravel(),
                                                  "total": total.ravel()})

    sums: dict[str, np.ndarray] = {}
    for row in (terms.select("model", "n", "near").mapInArrow(products, "model string, i long, j long, total long")
                .groupBy("model", "i", "j").agg(F.sum("total").alias("total")).collect()):
        sums.setdefault(row.model, np.zeros((BUCKETS + 1, BUCKETS + 1)))[row.i, row.j] = row.total
    main = {}
    for model, of in sums.items():
        mean = of[0, 1:] / of[0, 0]
        _, directions = np.linalg.eigh(of[1:, 1:] / of[0, 0] - np.outer(mean, mean))
        first = directions[:, ::-1][:, :size]
        main[model] = first * np.where(first[np.abs(first).argmax(0), range(size)] < 0, -1, 1)
    return main


def fit_models(rows: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """model, word, vector: `size` finite numbers for every distinct token of each model.

    `rows` holds `model, path, pos, token`, where the model is a few names at most and the same
    for a whole file. The tokens are gone through once for all models, and the neighbour counts
    are written once, for the directions and for the vectors. Terms with similar neighbours get
    similar vectors. A term without a neighbour has zeros.
    """
    spark = rows.sparkSession
    terms = write_table(_near_buckets(rows, seed), work_dir(spark, "features", "neighbours", uuid4().hex))
    near, vector = F.col("near"), F.lit(None).cast("array<double>")
    for model, main in _main_directions(terms, size).items():
        directions = main / UNIT
        vector = F.when(F.col("model") == model, F.array(*[
            sum((near[b] * float(directions[b, i]) for b in range(BUCKETS)), F.lit(0.0)) for i in range(size)])).otherwise(vector)
    return terms.select("model", "word", vector.alias("vector"))


def fit_word_vectors(rows: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """word, vector: `size` finite numbers for every distinct token of `path, pos, token`."""
    return fit_models(rows.withColumn("model", F.lit("all")), size, seed).drop("model")


def _sequence(rows: DataFrame) -> DataFrame:
    return rows.select("path", F.col("line_no").alias("pos"), "token")


def word_vectors(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """word, vector: a 3-number vector for every term of the token files."""
    return fit_word_vectors(_sequence(scan_token_files(Tables(spark, folder).token_lines())), 3, seed)


def _probe_words(spark: SparkSession, folder: str) -> DataFrame:
    vocab = marker_vocabulary(Tables(spark, folder).marker_lists())
    return vocab.where(F.col("list_name") == PROBE_LIST).select("word")


def word_vector_lookup(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """word, vector for each probe word; null when the word never occurs as a token."""
    vectors = word_vectors(spark, folder, seed)
    return _probe_words(spark, folder).join(vectors, "word", "left").select("word", "vector")


def author_word_vectors(spark: SparkSession, folder: str, labels: Sequence[int] = (7, 12),
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """model, word, vector: probe words looked up in one model per chosen author (trained
    on that author's train files) and in one 'unknown' model trained on all test files."""
    rows = scan_token_files(Tables(spark, folder).token_lines())
    model = F.when(F.col("split") == "test", "unknown").when(
        (F.col("split") == "train") & F.col("label").isin(*labels), F.col("label").cast("string"))
    found = fit_models(rows.select(model.alias("model"), "path", F.col("line_no").alias("pos"), "token")
                       .where("model IS NOT NULL"), 3, seed)
    models = F.array(*[F.lit(str(name)) for name in (*labels, "unknown")])
    return (_probe_words(spark, folder).select(F.explode(models).alias("model"), "word")
            .join(found, ["model", "word"], "left").select("model", "word", "vector"))


def _occurrences(docs: DataFrame, key: str = "path", tokens: str = "tokens") -> DataFrame:
    return T.explode_rows(docs, [key], F.col(tokens), "pos", "token")


def mean_vectors(docs: DataFrame, vectors: DataFrame, size: int, key: str = "path",
                 tokens: str = "tokens") -> DataFrame:
    """key, vector: mean of the vectors of each document's tokens (repeats counted, tokens
    without a vector skipped), zeros when none has a vector."""
    counts = (_occurrences(docs, key, tokens).groupBy(key, F.col("token").alias("word"))
              .agg(F.count(F.lit(1)).alias("_times")))
    sums = counts.join(vectors, "word").groupBy(key).agg(
        F.sum("_times").alias("_n"),
        *[F.sum(F.col("_times") * F.col("vector")[i]).alias(f"_s{i}") for i in range(size)])
    means = sums.select(key, F.array(*[F.col(f"_s{i}") / F.col("_n") for i in range(size)]).alias("_mean"))
    zeros = F.array(*[F.lit(0.0)] * size)
    return (docs.select(key).join(means, key, "left")
            .select(key, F.coalesce("_mean", zeros).alias("vector")))


def document_vectors(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """path, n_tokens, vector: each article's mean word vector (2 numbers), the vectors
    learned from all articles."""
    docs = A.scan_documents(Tables(spark, folder).article_files()).select(
        "path", T.regex_tokens("text").alias("tokens"))
    docs = write_table(docs, work_dir(spark, "features", "article_tokens", folder))
    means = mean_vectors(docs, fit_word_vectors(_occurrences(docs), 2, seed), 2)
    sizes = docs.select("path", F.size("tokens").cast("bigint").alias("n_tokens"))
    return sizes.join(means, "path").select("path", "n_tokens", "vector")


def embedding_author_classifier(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Attributes articles from their mean word vector: path, split, label, prediction, correct.

    Vectors (2 numbers) are learned from labelled train articles only; a logistic
    regression is fitted on those articles and applied to every article.
    """
    docs = A.scan_documents(Tables(spark, folder).article_files()).select(
        "path", "split", "label", T.regex_tokens("text").alias("tokens"))
    docs = write_table(docs, work_dir(spark, "features", "labelled_article_tokens", folder))
    train = docs.where((F.col("split") == "train") & F.col("label").isNotNull())
    means = mean_vectors(docs, fit_word_vectors(_occurrences(train), 2, seed), 2)
    features = docs.select("path", "split", "label").join(means, "path").select(
        "path", "split", "label", array_to_vector("vector").alias("features"))
    features = write_table(features, work_dir(spark, "features", "embedding", folder))
    scoring, _, _ = fit_indexed(features.where(F.col("split") == "train"), EMBEDDING_PRESET)
    model = PipelineModel(stages=scoring)
    save_model(model, work_dir(spark, "models", "embedding", folder))
    scored = score(model, features, ["path", "split", "label"])
    return write_table(scored, work_dir(spark, "scored", "embedding", folder))
