"""Maximum-entropy language model over hashed n-gram and skip features.

A word is found in three steps: its class, its slot within the class, and the word within its
slot. Classes group word endings that follow similar words; slots divide a class's words by
their hash. Class and slot are each chosen by a softmax that adds up weights of hashed features:
the previous word, the last two endings, and the endings two and three words back, for slots
together with the class. Within a slot, words share the probability by their counts in the
training texts plus one, and one more count is left for all unseen words.

Word counts stay in a distributed table. What reaches the driver or every executor are the
ending classes, the most frequent words and the weights. The tables of weights have a number
of rows that follows the cube root of the training tokens: a few megabytes for millions of
tokens, some hundred for 10 trillion.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.llm.tables import id_remainder, read_table, stored, words

ENDINGS = 1 << 12
ENDINGS_BEFORE = 256  # groups of endings that tell the classes of those after them
CLASSES = 24
SLOTS = 16
TEMPLATES = 4
SLOT_TEMPLATES = 2  # slots depend on the first templates only
FREQUENT_WORDS = 1 << 18
END = 0  # number of the token that ends every text
HISTORY = 3
REMEMBERED_WORDS = 400_000
REMEMBERED_BYTES = 48  # longer words are not remembered
_AT_ONCE = 1 << 15  # tokens whose probabilities are worked out together
_TEXTS_AT_ONCE = 256
_BLOCK = 1 << 17  # numbers that are added up over all tasks together
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd number near 2**64 divided by the golden ratio


class WordNumbers(dict):
    """A 64-bit number for every word: 52 bits of its hash, then 12 of its last three bytes."""

    def __missing__(self, word: bytes) -> int:
        ending = 1 + xxhash.xxh32_intdigest(word[-3:]) % (ENDINGS - 1)
        number = xxhash.xxh64_intdigest(word) >> 12 << 12 | ending
        if len(word) <= REMEMBERED_BYTES:
            self[word] = number
        return number


def numbered(texts: list[bytes | None], numbers: WordNumbers) -> list[np.ndarray]:
    """Each text as word numbers, between three `END`s that stand for no context and a last
    one that is a token of the text."""
    if len(numbers) > REMEMBERED_WORDS:
        numbers.clear()
    found = []
    for text in texts:
        tokens = words(text)
        ids = np.zeros(len(tokens) + HISTORY + 1, np.uint64)
        ids[HISTORY:-1] = np.fromiter(map(numbers.__getitem__, tokens), np.uint64, len(tokens))
        found.append(ids)
    return found


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbered texts in one array, the places of their tokens in it, and each token's text."""
    text = np.repeat(np.arange(len(texts)), [len(t) - HISTORY for t in texts])
    return np.concatenate(texts), np.arange(len(text)) + HISTORY * (text + 1), text


def context_features(ids: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """A number for what each of the templates sees before the tokens at places `at`."""
    ending = ids & np.uint64(ENDINGS - 1)
    one, two, three = ending[at - 1], ending[at - 2], ending[at - 3]
    size = np.uint64(ENDINGS)
    return [ids[at - 1], one * size + two, two + size * size, three + size * size * np.uint64(2)]


@dataclass
class Choice:
    """A softmax over options, whose weights are looked up by hashed features."""

    prior: np.ndarray  # logarithm of each option's share, a row for each of the conditions
    weights: np.ndarray  # a block of rows for each template, a column for each option
    templates: int

    @classmethod
    def between(cls, held: np.ndarray, templates: int, buckets: int) -> Choice:
        """Options that hold so many counts under each condition, without weights yet."""
        return cls(np.log(held / held.sum(1, keepdims=True)).astype(np.float32),
                   np.zeros((templates * buckets, held.shape[1]), np.float32), templates)

    def rows(self, features: list[np.ndarray], given: np.ndarray) -> list[np.ndarray]:
        """Rows of the weights for features under a condition, one array for each template."""
        buckets = len(self.weights) // self.templates
        shift, condition = np.uint64(65 - buckets.bit_length()), given.astype(np.uint64) << np.uint64(40)
        return [((f ^ condition) * _MIX >> shift).astype(np.int64) + i * buckets for i, f in enumerate(features[:self.templates])]

    def probabilities(self, rows: list[np.ndarray], given: np.ndarray) -> np.ndarray:
        """Each option's probability in each context."""
        margin = self.prior[given]
        for r in rows:
            margin += self.weights.take(r, 0)
        odds = np.exp(margin, out=margin)
        odds /= np.einsum("ij->i", odds)[:, None]
        return odds


@dataclass
class ContextModel:
    """Class of each ending, what the slots hold, and the choices of a class and of a slot."""

    class_of: np.ndarray
    held: np.ndarray  # by class and slot: counts plus one of the words, and one for the unseen
    choices: tuple[Choice, Choice]

    @classmethod
    def untrained(cls, class_of: np.ndarray, held: np.ndarray, buckets: int) -> ContextModel:
        return cls(class_of, held, (Choice.between(held.sum(1)[None], TEMPLATES, buckets), Choice.between(held, SLOT_TEMPLATES, 4 * buckets)))

    def taken(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and slot of each token."""
        return self.class_of[(ids & np.uint64(ENDINGS - 1)).astype(np.int64)], slot(ids)

    def steps(self, ids: np.ndarray, at: np.ndarray) -> Iterator[tuple[Choice, list[np.ndarray], np.ndarray, np.ndarray]]:
        """For each choice on the way to the tokens at places `at`: the choice, its rows of
        weights, its options' probabilities, and the options taken."""
        features, (own_class, own_slot) = context_features(ids, at), self.taken(ids[at])
        for choice, given, own in zip(self.choices, (np.zeros_like(own_class), own_class), (own_class, own_slot)):
            rows = choice.rows(features, given)
            yield choice, rows, choice.probabilities(rows, given), own

    def log_odds(self, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each token, log10 of P(class and slot | context) / (what the slot holds)."""
        parts = []
        for start in range(0, len(places), _AT_ONCE):
            at = places[start:start + _AT_ONCE]
            log_p = sum(np.log(p[np.arange(len(at)), own]) for _, _, p, own in self.steps(ids, at))
            parts.append(log_p - np.log(self.held[self.taken(ids[at])]))
        return np.concatenate(parts) / np.log(10)


def slot(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(12)).astype(np.int64) & SLOTS - 1


def _summed(docs: DataFrame, size: int, add: Callable[[list[np.ndarray], np.ndarray], None]) -> np.ndarray:
    """The sum of one array of `size` numbers per task, which `add` fills from numbered texts.

    The arrays are added up in blocks, first within groups of tasks, then over the groups, so
    that a single array reaches the driver, however many tasks there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, numbers = np.zeros(size), WordNumbers()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for start in range(0, len(texts), _TEXTS_AT_ONCE):
                add(numbered(texts[start:start + _TEXTS_AT_ONCE], numbers), total)
        for start in range(0, size, _BLOCK):
            yield pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()], "start": [start],
                                              "total": [total[start:start + _BLOCK].astype(np.float32).tobytes()]})

    parts = docs.select("text").mapInArrow(run, "task long, start long, total binary").rdd
    groups = max(1, math.isqrt(parts.getNumPartitions()))
    blocks = min(groups * groups, math.ceil(size / _BLOCK)) or 1
    sums = (parts.map(lambda row: ((row.start, row.task % groups), np.frombuffer(row.total, np.float32)))
            .reduceByKey(np.add, blocks * groups).map(lambda block: (block[0][0], block[1])).reduceByKey(np.add, blocks))
    total = np.zeros(size)
    for start, block in sums.collect():
        total[start:start + len(block)] = block
    return total


def learn_classes(follows: np.ndarray) -> np.ndarray:
    """A class for every ending, by clustering endings on how often they follow others."""
    often = follows.sum(1)
    profile = np.sqrt(follows / np.maximum(often, 1)[:, None])
    class_of = np.zeros(ENDINGS, np.int64)
    centers = profile[1 + np.argsort(-often[1:], kind="stable")[:CLASSES - 1]]
    for _ in range(20):
        class_of[1:] = 1 + (profile[1:] @ centers.T).argmax(1)
        sums = np.stack([often[class_of == c] @ profile[class_of == c] for c in range(1, CLASSES)])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(length > 0, sums / np.maximum(length, 1e-9), centers)
    return class_of


def _halves(total: np.ndarray, options: int) -> np.ndarray:
    """How often each option (a row) came and was expected with each feature (a column)."""
    return total.reshape(2, options, -1)


def _gradient(model: ContextModel) -> Callable[[list[np.ndarray], np.ndarray], None]:
    """Adds up, for each choice, feature and option, how often it came and was expected."""

    def add(texts: list[np.ndarray], total: np.ndarray) -> None:
        ids, places, _ = joined(texts)
        for start in range(0, len(places), _AT_ONCE):
            done = 0
            for choice, rows, p, own in model.steps(ids, places[start:start + _AT_ONCE]):
                size, options = choice.weights.size, choice.weights.shape[1]
                came, expected = _halves(total[done:done + 2 * size], options)
                done += 2 * size
                buckets, p = came.shape[1] // choice.templates, p.T.astype(float)
                for i, r in enumerate(rows):  # a template's rows lie together, so only they are added to
                    block, r = slice(i * buckets, (i + 1) * buckets), r - i * buckets
                    came[:, block] += np.bincount(own * buckets + r, minlength=options * buckets).reshape(options, -1)
                    for option in range(options):
                        expected[option, block] += np.bincount(r, p[option], buckets)

    return add


@dataclass
class LanguageModel:
    context: ContextModel
    counts: DataFrame  # word, n: every word of the training texts
    tokens: int
    distinct: int


def train(docs: DataFrame, rounds: int = 4) -> LanguageModel:
    """A model of the texts of `docs`; a null text is an empty one.

    Each round takes the gradient over its own share of the documents, so every document is
    used once. A weight's step is its gradient relative to what the model expected.
    """
    counted = stored(docs.select("text").mapInArrow(_count_words, "word long, endings long, n long")
                     .groupBy("word", "endings").agg(F.sum("n").alias("n")), "word_counts")
    counts = counted.filter("word IS NOT NULL").select("word", "n")
    pairs = counted.filter("endings IS NOT NULL").select("endings", "n").toArrow()  # at most ENDINGS * ENDINGS_BEFORE rows
    follows = np.zeros(ENDINGS * ENDINGS_BEFORE)
    follows[pairs["endings"].to_numpy()] = pairs["n"].to_numpy()
    # at most ENDINGS * SLOTS rows
    by_slot = counts.groupBy(F.col("word").bitwiseAND(ENDINGS * SLOTS - 1).alias("word")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    n, distinct = (by_slot[c].to_numpy() for c in ("n", "words"))
    tokens = int(n.sum())
    class_of, held = learn_classes(follows.reshape(ENDINGS, ENDINGS_BEFORE)), np.ones((CLASSES, SLOTS))
    model = ContextModel.untrained(class_of, held, 1)
    np.add.at(held, model.taken(by_slot["word"].to_numpy().view(np.uint64)), n + distinct)
    model = ContextModel.untrained(class_of, held, 1 << round(math.log2(16 * max(tokens, 1) ** (1 / 3))))
    for turn in range(rounds):
        share = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn)
        total = _summed(share, 2 * sum(c.weights.size for c in model.choices), _gradient(model))
        for choice in model.choices:
            came, expected = _halves(total[:2 * choice.weights.size], choice.weights.shape[1])
            choice.weights += (np.log1p((came - expected) / (expected + 1)) / choice.templates).T.astype(np.float32)
            total = total[2 * choice.weights.size:]
    return LanguageModel(model, counts, tokens, int(distinct.sum()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, and of pairs of `endings` that follow each other, from one reading of the texts."""
    numbers, follows = WordNumbers(), np.zeros(ENDINGS * ENDINGS_BEFORE, np.int64)
    for batch in batches:
        texts = numbered(batch.column("text").cast(pa.binary()).to_pylist(), numbers)
        if texts:
            word, n = np.unique(np.concatenate([t[HISTORY:] for t in texts]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "endings": pa.nulls(len(n), pa.int64()), "n": n})
            ending = (np.concatenate(texts) & np.uint64(ENDINGS - 1)).astype(np.int64)
            follows += np.bincount(ending[1:] * ENDINGS_BEFORE + ending[:-1] % ENDINGS_BEFORE, minlength=len(follows))
    pairs = np.flatnonzero(follows)
    yield pa.RecordBatch.from_pydict({"word": pa.nulls(len(pairs), pa.int64()), "endings": pairs, "n": follows[pairs]})


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """log10 probability of every text of `docs`, as the model and plain word counts see it.

    Returns `doc_id`, `n_tokens` (words and one end), `n_known` (tokens that occur in the
    training texts), `train_tokens`, `base_score` and `score`. A null text is an empty one:
    its end is its only token. Repeated rows are scored each time.

    The logarithms of the most frequent words' counts are added up on the spot; the words
    that are left are joined to the table of counts, where none of them is frequent.
    """
    frequent = model.counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    # closed by a word that never came, so that every search ends at a place in the table
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.context, np.append(frequent["word"].to_numpy(), np.iinfo(np.int64).max), np.append(frequent["n"].to_numpy(), 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, known, known_n = shared.value
        numbers, row = WordNumbers(), TaskContext.get().partitionId() << 36
        for whole in batches:
            for start in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(start, _TEXTS_AT_ONCE)
                n = batch.num_rows
                ids, places, text = joined(numbered(batch.column("text").cast(pa.binary()).to_pylist(), numbers))
                word, which = np.unique(ids[places].view(np.int64), return_inverse=True)
                place = np.searchsorted(known, word)
                times = np.where(known[place] == word, known_n[place], 0)
                rare, rare_times = np.unique((text * len(word) + which)[times[which] == 0], return_counts=True)
                ends = np.searchsorted(rare, np.arange(n + 1) * len(word)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "row": np.arange(row, row + n), "doc_id": batch.column("doc_id"),
                    "n_tokens": np.bincount(text, minlength=n),
                    "n_known": np.bincount(text, (times > 0)[which], n).astype(np.int64),
                    "logs": np.bincount(text, np.log10(times + 1.0)[which], n),
                    "context": np.bincount(text, context.log_odds(ids, places), n),
                    "rare": pa.ListArray.from_arrays(ends, word[rare % len(word)]),
                    "times": pa.ListArray.from_arrays(ends, rare_times)})
                row += n

    rows = docs.select("doc_id", "text")
    found = stored(rows.mapInArrow(
        run, f"row long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, "
             "logs double, context double, rare array<long>, times array<long>"), "scored_texts")
    rare = (found.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w"))
            .select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
            .join(model.counts, "word").groupBy("row")
            .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more_logs")))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return found.drop("rare", "times").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (logs + F.col("context")).alias("score"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all texts of `documents` by a model of six sevenths of them.

    Documents whose id falls into fold 2 of 7 are held out of training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 7) == 2
    return score(docs, train(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
