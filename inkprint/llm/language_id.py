"""Language identification with language-bitmask filters over byte 4-grams.

All languages share one Bloom filter whose slots hold a bit per language. The slots of a
4-gram, ANDed, give every language that contains it. A text's language is the one that
contains most of its 4-grams, after the hits expected by chance are taken off.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.llm.tables import id_remainder, read_table, stored

UNDETERMINED = "und"
SLOT_BITS = 21
# Odd and below 2**31, so that the product with a 32-bit gram fits a signed long.
MULTIPLIERS = (1640531527, 1277803737, 2027808485)
PER_MASK = 63  # languages whose bits share a 64-bit mask
# A language holds a gram if it uses it at least this often, against its heaviest user.
SHARE_OF_HEAVIEST = 0.2

# A-Z in lower case; other ASCII bytes but letters as a space.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32
                 for b in range(256)], np.uint8)


def grams(text: bytes) -> np.ndarray:
    """The byte 4-grams of a text as 32-bit numbers; a run of non-letters is one space."""
    folded = FOLD[np.frombuffer(b" " + text + b" ", np.uint8)]
    gap = folded == 32
    b = np.append(folded[np.append(True, ~(gap[1:] & gap[:-1]))], np.uint8(32)).astype(np.uint32)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(
        c.isalpha() for c in text.decode("utf-8", "replace"))


@dataclass
class LanguageFilter:
    """Slot s of `slots[i // 63]` has bit i % 63 set if a gram of `languages[i]` falls into it."""

    languages: list[str]
    slots: list[np.ndarray]
    common: int  # the language with most training documents, for texts without a hit

    def __post_init__(self):
        self.bits = [(mask, self.slots[mask].dtype.type(1 << bit)) for mask, bit in
                     (divmod(i, PER_MASK) for i in range(len(self.languages)))]
        filled = np.array([np.count_nonzero(self.slots[m] & b) for m, b in self.bits]) / (1 << SLOT_BITS)
        self.by_chance = filled ** len(MULTIPLIERS)

    def containing(self, found: np.ndarray) -> list[np.ndarray]:
        """For each gram, the bits of all languages that contain it, one array per mask."""
        places = [found * np.uint32(m) >> np.uint32(32 - SLOT_BITS) for m in MULTIPLIERS]
        return [np.bitwise_and.reduce([slots[p] for p in places]) for slots in self.slots]

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """Language and the share of the text's grams it explains (0 to 1)."""
        if not self.languages or not text or not has_letter(text):
            return UNDETERMINED, 0.0
        found = grams(text)
        masks = self.containing(found)
        hits = np.array([np.count_nonzero(masks[m] & b) for m, b in self.bits]) / len(found)
        share = np.clip((hits - self.by_chance) / (1 - self.by_chance), 0, 1)
        best = int(share.argmax()) if share.any() else self.common
        return self.languages[best], float(share[best])


def even_share(sizes: Iterable[int], total: int) -> float:
    """The most that each group may give so that all give `total` together; small ones give all."""
    sizes = sorted(sizes)
    for i, size in enumerate(sizes):
        if size * (len(sizes) - i) > total:
            return total / (len(sizes) - i)
        total -= size
    return sizes[-1]


def train(docs: DataFrame, max_documents: int = 20_000) -> LanguageFilter:
    """A filter learned from `text`, `lang` of `docs`; rows with a null in either are left out.

    At most about `max_documents` rows are read, chosen by a hash of their `doc_id`: all rows of
    rare languages and equally many of each other one. An empty table gives a filter without
    languages; otherwise a ValueError is raised if there is no labelled text.
    """
    labelled = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        if docs.isEmpty():
            return LanguageFilter([], [], 0)
        raise ValueError("no labelled text to learn from")
    languages = sorted(sizes)
    parts = 1_000_000
    share = even_share(sizes.values(), max_documents)
    taken = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, parts * min(share / n, 1.0))])
    counts = (labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < taken[F.col("lang")])
              .mapInArrow(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = stored(counts, "language_grams")
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    rates = F.array(*[F.sum(F.when(F.col("lang") == lang, F.col("n") / totals.get(lang, 1)).otherwise(0.0))
                      for lang in languages])
    groups = [range(i, min(i + PER_MASK, len(languages))) for i in range(0, len(languages), PER_MASK)]
    masks = [sum((F.when(F.col("rates")[i] >= SHARE_OF_HEAVIEST * F.array_max("rates"), 1 << i - group[0]).otherwise(0)
                  for i in group), F.lit(0).cast("long")).alias(f"mask{g}") for g, group in enumerate(groups)]
    slot = [F.shiftright((F.col("gram") * m).bitwiseAND(0xFFFFFFFF), 32 - SLOT_BITS) for m in MULTIPLIERS]
    filled = (counts.groupBy("gram").agg(rates.alias("rates"))
              .select(F.explode(F.array(*slot)).alias("slot"), *masks).groupBy("slot")
              .agg(*[F.bit_or(f"mask{g}").alias(f"mask{g}") for g in range(len(groups))]).toArrow())  # at most 2**SLOT_BITS rows
    slots = [np.zeros(1 << SLOT_BITS, np.min_scalar_type((1 << len(group)) - 1)) for group in groups]
    for g, part in enumerate(slots):
        part[filled["slot"].to_numpy()] = filled[f"mask{g}"].to_numpy()
    return LanguageFilter(languages, slots, languages.index(max(sizes, key=lambda x: (sizes[x], x))))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_lang: dict[str, list[np.ndarray]] = {}
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for text, lang in zip(texts, batch.column("lang").to_pylist()):
            by_lang.setdefault(lang, []).append(grams(text))
        for lang, found in by_lang.items():
            gram, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(n), pa.string()), "gram": gram.astype(np.int64), "n": n})


def detect(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` (0 to 1) for every row of `docs`.

    A null text, an empty one or one without a letter gets `und` and score 0. Only `text` is
    looked at; other columns are ignored and repeated rows are answered each time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
                "score": pa.array([score for _, score in found], pa.float64())})

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                "lang_pred string, score double")


def keep_known(docs: DataFrame, model: LanguageFilter, min_score: float = 0.3) -> DataFrame:
    """The rows of `docs`, all columns, whose text is in one of the learned languages.

    Texts without a letter go, and those of whose grams the best language explains less than
    `min_score`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([shared.value.predict(t)[1] >= min_score for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of `documents`, learned from four fifths of them.

    Documents whose id falls into fold 0 of 5 are held out of training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    found = detect(docs, train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
