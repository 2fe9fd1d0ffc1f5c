"""Text quality classifier: a factorisation machine over hashed words and text structure.

Every text becomes a sparse vector of hashed word frequencies, figures on its structure
and its length. The machine adds a weight for each feature and, for each pair of features,
the product of their low-rank factors; the sum-of-squares identity gives all pairs at once,
in time linear in the number of features.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.llm.tables import id_remainder, read_table

WORD_BUCKETS = 1 << 12
STRUCTURE = ("letters", "capitals", "digits", "marks", "symbols", "repeated neighbours", "distinct words",
             "mark-only words", "mean word length", "repeated lines", "words per line", "length")
N_FEATURES = WORD_BUCKETS + len(STRUCTURE)

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = _LETTER[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_MARK = np.isin(np.arange(256), list(b".,;:!?'\"()-"))
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; null counts as empty."""
    text = text or b""
    tokens = text.split()
    counts = Counter(tokens)
    n = max(len(tokens), 1)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    visible = max(seen[~_SPACE].sum(), 1)
    lines = [x for x in text.split(b"\n") if x.strip()]
    marks = seen[~(_LETTER | _DIGIT | _SPACE | _MARK)].sum()
    structure = np.array([
        seen[_LETTER].sum() / visible, seen[_UPPER].sum() / visible, seen[_DIGIT].sum() / visible,
        seen[_MARK].sum() / visible, marks / visible,
        sum(map(bytes.__eq__, tokens, tokens[1:])) / n, len(counts) / n,
        sum(k for w, k in counts.items() if not w.strip(b".,;:!?'\"()-|#$%&*=+/<>~^_")) / n,
        visible / n / 16, 1 - len(set(lines)) / max(len(lines), 1),
        np.log1p(n / max(len(lines), 1)) / 8, np.log1p(n) / 16])
    bucket = np.fromiter((xxhash.xxh32_intdigest(w.lower()) % WORD_BUCKETS for w in counts), np.int64, len(counts))
    value = np.sqrt(np.fromiter(counts.values(), np.float64, len(counts)) / n)
    return (np.append(bucket, np.arange(WORD_BUCKETS, N_FEATURES)), np.append(value, structure))


@dataclass
class FactorMachine:
    """Bias, weights and factors; `center` and `scale` standardise the structure figures."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def standard(self, value: np.ndarray) -> np.ndarray:
        value = value.copy()
        k = len(STRUCTURE)
        value[-k:] = np.clip((value[-k:] - self.center) / self.scale, -5, 5) / 4
        return value

    def probability(self, text: bytes | None) -> float:
        index, value = features(text)
        value = self.standard(value)
        terms = self.factors[index] * value[:, None]
        pairs = (terms.sum(0) ** 2 - (terms ** 2).sum(0)).sum() / 2
        margin = self.bias + self.weights[index] @ value + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000, rank: int = 4,
          epochs: int = 6, seed: int = 1) -> FactorMachine:
    """A machine learned from `text` of `docs` and `quality` (1 or 0) of `labels`, by `doc_id`.

    Features are taken on the executors. The model is fitted to those of at most about
    `max_documents` documents, chosen by a hash of their id; rows with a null label do not
    count. Without any document or label left, a table of documents raises ValueError, and an
    empty one gives a machine that scores all texts 0.5.
    """
    labels = labels.filter("quality IS NOT NULL").select("doc_id", "quality").dropDuplicates(["doc_id"])
    parts = 1_000_000
    if docs.isEmpty():
        k = len(STRUCTURE)
        return FactorMachine(0.0, np.zeros(N_FEATURES), np.zeros((N_FEATURES, rank)), np.zeros(k), np.ones(k))
    n = labels.count()
    if not n:
        raise ValueError("no labelled document to learn from")
    chosen = labels.filter((F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < parts * max_documents / n)
                           | F.lit(n <= max_documents))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "quality")
    sample = rows.mapInArrow(_feature_rows, "doc_id long, quality int, index binary, value binary").toPandas()
    if not len(sample):
        raise ValueError("no labelled document to learn from")
    sample = sample.sort_values("doc_id")
    return fit([np.frombuffer(x, np.int32) for x in sample["index"]],
               [np.frombuffer(x, np.float32).astype(float) for x in sample["value"]],
               sample["quality"].to_numpy(float), rank, epochs, seed)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").cast(pa.int64()), "quality": batch.column("quality").cast(pa.int32()),
            "index": pa.array([i.astype(np.int32).tobytes() for i, _ in found], pa.binary()),
            "value": pa.array([v.astype(np.float32).tobytes() for _, v in found], pa.binary())})


def fit(index: list[np.ndarray], value: list[np.ndarray], label: np.ndarray, rank: int, epochs: int,
        seed: int) -> FactorMachine:
    """Mini-batch gradient descent with Adagrad steps; both classes weigh the same."""
    rng = np.random.default_rng(seed)
    k = len(STRUCTURE)
    structure = np.array([v[-k:] for v in value])
    share = np.clip(label.mean(), 0.02, 0.98)
    model = FactorMachine(0.0, np.zeros(N_FEATURES), rng.normal(0, 0.02, (N_FEATURES, rank)),
                          structure.mean(0), structure.std(0) + 1e-3)
    value = [model.standard(v) for v in value]
    weight = np.where(label > 0.5, 0.5 / share, 0.5 / (1 - share))
    seen_bias, seen_w, seen_f = 1e-2, np.full(N_FEATURES, 1e-2), np.full((N_FEATURES, rank), 1e-2)
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for start in range(0, len(order), 64):
            rows = order[start:start + 64]
            i, x = np.concatenate([index[r] for r in rows]), np.concatenate([value[r] for r in rows])
            sizes = np.array([len(index[r]) for r in rows])
            first, row = np.r_[0, sizes.cumsum()[:-1]], np.repeat(np.arange(len(rows)), sizes)
            terms = model.factors[i] * x[:, None]
            total = np.add.reduceat(terms, first)
            margin = (model.bias + np.add.reduceat(model.weights[i] * x, first)
                      + (total ** 2 - np.add.reduceat(terms ** 2, first)).sum(1) / 2)
            error = weight[rows] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[rows]) / len(rows)
            ex = error[row] * x
            used, place = np.unique(i, return_inverse=True)
            slope_w = np.bincount(place, ex) + 1e-5 * model.weights[used]
            slopes = ex[:, None] * (total[row] - terms)
            slope_f = np.stack([np.bincount(place, s) for s in slopes.T], 1) + 1e-5 * model.factors[used]
            seen_bias += error.sum() ** 2
            seen_w[used] += slope_w ** 2
            seen_f[used] += slope_f ** 2
            model.bias -= 0.1 * error.sum() / seen_bias ** 0.5
            model.weights[used] -= 0.1 * slope_w / seen_w[used] ** 0.5
            model.factors[used] -= 0.05 * slope_f / seen_f[used] ** 0.5
    return model


def score(docs: DataFrame, model: FactorMachine) -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher for better text) for every row of `docs`.

    Null texts are scored as empty ones. Only `text` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.probability(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: FactorMachine, min_score: float = 0.5) -> DataFrame:
    """The rows of `docs`, all columns, whose text scores at least `min_score`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([shared.value.probability(t) >= min_score for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every text of `documents`, learned from two thirds of the labels.

    Documents whose id falls into fold 1 of 3 are held out of training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = train(docs, read_table(spark, folder, "labels").filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
