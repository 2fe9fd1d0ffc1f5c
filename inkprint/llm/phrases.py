"""Fixed phrases of each language: words that stand together more than their parts suggest.

Phrases are found by mining a sample first. What is frequent there, for its size, is
proposed. One pass over all texts then counts exactly the proposed phrases. Of their negative
border, phrases that were not proposed though both phrases one word shorter were, it only counts
hashes, which are shorter to move. Where one turns out frequent, a second pass counts these
phrases exactly, together with all longer ones that they may lead to.

Proposed phrases are looked up in a bit table of fixed size that every task gets. Two phrases
can share a bit or a hash; then more is counted than needed, and nothing is missed or miscounted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkprint.llm.tables import read_table, stored

TABLE_BITS = 25
SLOT_BITS = 40  # phrases that are not proposed are counted by so many bits of their hash
SAMPLED = 4  # one document in so many proposes phrases
_CUTS = b".,;:!?\n\x0b\x0c\r"
_CUT = b"\xff"  # stands between pieces of text; never part of UTF-8
_PREPARE = bytes.maketrans(_CUTS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _CUT * len(_CUTS) + b"abcdefghijklmnopqrstuvwxyz")
_BLOCK = 3_000_000  # bytes of text counted together
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(words: list[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _longer(hashes: np.ndarray, next_word: np.ndarray) -> np.ndarray:
    """Hashes of phrases made longer by a word."""
    return (hashes ^ (hashes >> np.uint64(31))) * _SPREAD + next_word


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Places of hashes in a table of 2**bits bits."""
    return ((hashes ^ (hashes >> np.uint64(29))) * _SPREAD) >> np.uint64(64 - bits)


def _held(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    slots = slots >> np.uint64(SLOT_BITS - len(table).bit_length() - 2)
    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrases_in_reach(texts: list[bytes], lang: str, proposed: np.ndarray, before: np.ndarray | None, longest: int
                     ) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Phrases of up to `longest` words to count in `texts`, level by level: the phrases, how often
    each occurs, and the slots of all occurrences of phrases in reach that are not proposed.

    A phrase is in reach if both phrases one word shorter are proposed; single words always are.
    If `before` is the table of an earlier pass, `proposed` also holds what that pass missed. What
    was out of its reach may then be frequent, so it is counted and leads on to longer phrases;
    what was counted is left out.
    """
    split = (b" " + _CUT + b" ").join(t.translate(_PREPARE).replace(_CUT, b" " + _CUT + b" ") for t in texts).split()
    numbers = count()
    number = defaultdict(numbers.__next__, {_CUT: next(numbers)})
    words = np.fromiter(map(number.__getitem__, split), np.int32, len(split))
    del split
    names = list(number)
    word_hashes = _hash_words(names, lang)
    at = np.flatnonzero(words)
    hashes = word_hashes[words[at]]
    # whether the phrase that starts at a word may be frequent, and whether it was counted before
    is_open, counted = np.zeros(len(words), bool), np.zeros(len(words), bool)
    for size in range(1, longest + 1):
        slots = _slots(hashes, SLOT_BITS)
        held = _held(proposed, slots)
        if before is None:
            had, missing = np.zeros(len(at), bool), slots[~held]
        else:
            reached = counted[at] & counted[at + 1] if size > 1 else np.ones(len(at), bool)
            had, missing = reached & _held(before, slots), slots[:0]
            held |= ~reached
        new = np.flatnonzero(held & ~had)
        new = at[new[np.argsort(hashes[new])]]
        parts = [words[new + i] for i in range(size)]
        # equal phrases now lie together; two phrases with one hash only make more rows
        first = np.flatnonzero(reduce(np.logical_or, (np.append(True, p[1:] != p[:-1]) for p in parts))) if len(new) else new
        phrases = list(map(b" ".join, zip(*([names[w] for w in p[first].tolist()] for p in parts))))
        yield phrases, np.diff(np.append(first, len(new))), missing
        is_open[:], counted[:] = False, False
        is_open[at[held]], counted[at[had]] = True, True
        before_last = hashes[held]
        opened = at[held]
        follows = is_open[np.minimum(opened + 1, len(words) - 1)] & (opened + size < len(words))
        at = opened[follows]
        hashes = _longer(before_last[follows], word_hashes[words[at + size]])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of a language in blocks of a bounded size; long texts are cut between pieces."""
    cut = re.compile(b"[" + _CUTS + b"]")
    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            start = 0
            while start < len(text):
                end = cut.search(text, start + _BLOCK) if len(text) - start > _BLOCK else None
                part = text[start:end.start() if end else len(text)]
                start += len(part)
                waiting.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + len(part)
                if sizes[lang] > _BLOCK:
                    yield lang, waiting.pop(lang)
                    del sizes[lang]
        yield from waiting.items()


def _phrase_slots(phrases: DataFrame) -> DataFrame:
    """The slots of all `phrase`s of each `lang`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
                first, *rest = _hash_words(phrase.encode().split(b" "), lang)[:, None]
                hashes.append(reduce(_longer, rest, first))
            slots = _slots(np.concatenate(hashes), SLOT_BITS) if hashes else np.array([], np.uint64)
            yield pa.RecordBatch.from_pydict({"slot": slots.astype(np.int64)})

    return phrases.select("lang", "phrase").mapInArrow(run, "slot long")


def _bit_table(slots: DataFrame) -> np.ndarray:
    """The bit table of all `slot`s; its size does not depend on their number."""
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    # Spark numbers the bits of its bitmaps from 1 and keeps 32,768 in each
    bit = F.shiftright("slot", SLOT_BITS - TABLE_BITS) + 1
    bitmaps = slots.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    for part, bits in bitmaps.toLocalIterator():
        table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _slot_counts(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different slots in ascending order, and how often each occurs."""
    slots = np.sort(slots.view(np.int64))
    first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1])) if len(slots) else np.array([], np.int64)
    return slots[first], np.diff(np.append(first, len(slots)))


def _frequent_in_sample(texts: DataFrame, least: int, longest: int) -> np.ndarray:
    """The bit table of phrases of up to `longest` words that are frequent in a sample, for its size."""
    spark = texts.sparkSession
    sample = texts.filter(F.xxhash64(*texts.columns) % SAMPLED == 0).select("lang", "text")
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    for size in range(1, longest + 1):
        shared = spark.sparkContext.broadcast(table)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, size=size) -> Iterator[pa.RecordBatch]:
            for lang, block in _blocks(batches):
                *_, (_, _, missing) = phrases_in_reach(block, lang, shared.value, None, size)
                slots, times = _slot_counts(missing)
                yield pa.RecordBatch.from_pydict({"slot": slots, "n": times})

        # what a phrase at the bar has in the sample on average: a lower one widens the border
        frequent = (sample.mapInArrow(run, "slot long, n long").repartition("slot").groupBy("slot").agg(F.sum("n").alias("n"))
                    .filter(F.col("n") >= max(least // SAMPLED, 1)).select("slot"))
        table = table | _bit_table(stored(frequent, "proposed_phrases"))
        shared.destroy()
    return table


def frequent_phrases(texts: DataFrame, least: int, longest: int = 4, proposed: DataFrame | None = None) -> DataFrame:
    """Phrases of up to `longest` words that occur `least` times or more in the texts of a language.

    `texts` holds `lang` and `text`, neither null, the text as bytes. Returns `lang`, `phrase`,
    `words` (its number of words) and `n`, the exact count. The result does not depend on what is
    `proposed` (`lang`, `phrase`; by default what is frequent in a sample), only the work does.
    A row with an empty `phrase` gives the language's number of words.
    """
    spark = texts.sparkSession
    table = _frequent_in_sample(texts, least, longest - 1) if proposed is None else _bit_table(_phrase_slots(proposed))

    def counts(table: np.ndarray, before: np.ndarray | None) -> DataFrame:
        tables, is_first = spark.sparkContext.broadcast((table, before)), before is None

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, block in _blocks(batches):
                for level, (phrases, times, missing) in enumerate(phrases_in_reach(block, lang, *tables.value, longest)):
                    if is_first and level == 0:
                        phrases, times = [*phrases, b""], np.append(times, times.sum() + len(missing))
                    slots, slot_times = _slot_counts(missing)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang]).take(pa.array(np.zeros(len(phrases), np.int32))), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                        "slot": pa.nulls(len(phrases), pa.int64()), "n": times})
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.nulls(len(slots), pa.string()), "phrase": pa.nulls(len(slots), pa.string()), "slot": slots, "n": slot_times})

        # a block's phrases are counted already, so Spark need not look for repeats before moving them
        counted = (texts.select("lang", "text").mapInArrow(run, "lang string, phrase string, slot long, n long")
                   .repartition("slot", "phrase", "lang").groupBy("slot", "phrase", "lang").agg(F.sum("n").alias("n"))
                   .filter((F.col("n") >= least) | (F.col("phrase") == "")))
        found = stored(counted, "frequent_phrases")
        tables.destroy()
        return found

    found = counts(table, None)
    missed = found.filter("slot IS NOT NULL").select("slot")
    if not missed.isEmpty():
        found = found.unionAll(counts(table | _bit_table(missed), table))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return found.filter("phrase IS NOT NULL").select("lang", "phrase", words.alias("words"), "n")


def collocations(docs: DataFrame, least: int = 30, best: int = 2000) -> DataFrame:
    """The `best` phrases of two to four words of each `lang`, by how firmly they belong together.

    A phrase that occurs `a` times, `least` or more, is cut in two where that lowers its `score`
    most: 2,000,000 * a / (l + r), rounded down, where `l` and `r` count its two parts. The first
    such cut is taken. A phrase is left out if it stands in a longer one that is at least 80 % as
    frequent. Equal scores are ordered by `a`, then by phrase. `n` counts the language's words.

    Letters A-Z are lower-cased. Phrases do not go across `.,;:!?` or line ends; words are parted
    by spaces and tabs. Texts without a language count as `und`, null texts as empty. Repeated
    rows count each time; other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"),
                        F.xxhash64("doc_id", "text").alias("key")).filter("text IS NOT NULL")
    frequent = frequent_phrases(texts, least)
    total = frequent.filter("words = 0").select("lang", F.col("n").alias("total"))
    counts = frequent.filter("words > 0")
    candidates = counts.filter("words > 1").withColumnRenamed("n", "a")

    cut = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first")).withColumn(
        "rest", F.expr("substr(phrase, length(first) + 2)"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("CAST(2000000 AS decimal(7,0)) * CAST(a AS decimal(20,0)) div (CAST(l AS decimal(20,0)) + r)")
    scored = (cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    part = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(0, words - size), "
                  "i -> array_join(slice(split(phrase, ' '), i + 1, size), ' '))))")
    longer = (candidates.filter("words > 2").select("lang", F.explode(part).alias("phrase"), F.col("a").alias("of_longer"))
              .groupBy("lang", "phrase").agg(F.max("of_longer").alias("of_longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter("of_longer IS NULL OR 100 * of_longer < 80 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of each language of `documents`."""
    return collocations(read_table(spark, folder, "documents"))
