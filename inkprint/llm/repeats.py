"""Removal of passages that repeat across documents, found with suffix arrays.

A passage counts as repeated when it is `length` bytes long and also stands in a document
with a smaller `doc_id`. Comparing every passage with every other would mean moving the text
many times over, so the work narrows down:

1. Of equal texts only the one with the smallest id is looked at.
2. Every passage holds one anchor: the run of `ANCHOR` bytes in it that comes first in a fixed
   order. Equal passages have equal anchors, so those whose anchor stands in one text only are
   unique. The order is made so that many neighbouring passages share their anchor.
3. The passages around each remaining anchor are cut out as one fragment. Fragments of an
   anchor that are all equal repeat as a whole. Others repeat in part: a suffix array of the
   fragments brings equal passages next to each other and so tells the smallest id of each.
   Fragments meet by the hash of their anchor, so only the text around it moves with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkprint.llm.suffix_array import suffix_array
from inkprint.llm.tables import read_table, stored

ANCHOR = 26
_PART = 4  # bytes of the parts by which runs are put in order
# A run's class, in the highest bits, by the place of its smallest part: middle, either end, elsewhere.
_CLASS = np.full(ANCHOR - _PART + 1, 2 << 62, np.uint64)
_CLASS[[0, -1]], _CLASS[len(_CLASS) // 2] = 1 << 62, 0
# Anchors with more different fragments than this are made longer, which halves their fragments,
# so that no task has to hold all fragments of a very common passage.
MOST_FRAGMENTS = 2_000
_AT_ONCE = 1 << 16  # bytes whose anchors are looked for together, few enough for a processor's cache
_POSITION = np.uint64((1 << 20) - 1)  # bits that hold a position among them
_BLOCK = 60_000  # fragments' bytes, anchors included, in one suffix array, but for the last anchor's


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the `size` bytes from each position on, by joining ever longer runs."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    done = 1
    while done < size:
        step = min(done, size - done)
        later = hashes[step:]
        hashes = hashes[:-step] * np.uint64(0xD6E8FEB86659FD93) + (later ^ (later >> np.uint64(32)))
        done += step
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """Smallest value in the window that starts at each position."""
    done = 1
    while done < window:
        step = min(done, window - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _first_smallest(values: np.ndarray, window: int) -> np.ndarray:
    """Position of the smallest value in the window that starts at each position, by all but the lowest bits."""
    # with its position in the low bits, the first of equal values is the smallest
    placed = values & ~_POSITION | np.arange(len(values), dtype=np.uint64)
    return (_smallest(placed, window) & _POSITION).astype(np.int64)


def _in_order(data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A number for each run of `ANCHOR` bytes, whose hashes are given; the smallest in a passage is its anchor.

    Runs whose smallest part lies in their middle come first, then those where it lies at an
    end. Such runs are never crowded, so there are about a fifth fewer anchors than by hash alone.
    """
    place = _first_smallest(_hashes(data, _PART), len(_CLASS)) - np.arange(len(hashes))
    return _CLASS[place] | hashes >> np.uint64(2)


def anchors(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of all passages of `length` bytes in `texts`.

    Yields arrays: the text's number, the anchor's hash, the start of the first passage with
    this anchor, the number of such passages in a row, and the anchor's place in the first.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = sizes.cumsum()
    begins = ends - sizes
    for begin in range(0, len(data) - length + 1, _AT_ONCE):
        part = data[begin:begin + _AT_ONCE + length - 1]
        hashes = _hashes(part, ANCHOR)
        at = _first_smallest(_in_order(part, hashes), length - ANCHOR + 1)
        new = np.append(True, at[1:] != at[:-1])
        for edges in (begins, ends - length + 1):  # the first passage of a text, and the first that leaves it
            new[edges[(edges >= begin) & (edges < begin + len(at))] - begin] = True
        first = np.flatnonzero(new)
        passages = np.diff(np.append(first, len(at)))
        text = np.searchsorted(begins, first + begin, "right") - 1
        whole = first + begin + length <= ends[text]
        first, passages, text = first[whole], passages[whole], text[whole]
        yield text, hashes[at[first]].view(np.int64), first + begin - begins[text], passages, at[first] - first


def _find_anchors(length: int):
    """Rows for the anchors of a batch of texts, each with a `key` under which to look for its like.

    An anchor that stands in several of the batch's documents is `known` to be shared. Only the
    first of its rows then has the anchor as key. The others need no looking for and get keys of
    their own, so that a very common anchor does not bring all its rows to one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ids = batch.column("doc_id").to_numpy()
            found = list(anchors(texts, length))
            if not found:
                continue
            text, anchor, start, passages, place = map(np.concatenate, zip(*found))
            order = np.lexsort((ids[text], anchor))
            new = np.append(True, np.diff(anchor[order]) != 0)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(order)) - 1
            shared = ids[text[order[first]]] < ids[text[order[last]]]
            known = np.empty(len(order), bool)
            known[order] = np.repeat(shared, last - first + 1)
            key = anchor.copy()
            spread = order[~new & known[order]]
            key[spread] ^= np.uint64(0x9E3779B97F4A7C15).view(np.int64) * (ids[text[spread]] + (start[spread] << 20) + 1)
            # numbers that differ from row to row stand together, so that moved rows shrink more
            yield pa.RecordBatch.from_pydict({"known": known, "doc_id": ids[text], "key": key,
                                              "span": (start << 16) + (passages << 8) + place})

    return run


def _cut_fragments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text").to_pylist(), batch.column("found")
            rows = np.repeat(np.arange(len(texts)), found.value_lengths().to_numpy())
            span = found.flatten().to_numpy()
            start, passages = span >> 16, span >> 8 & 255
            fragments = [texts[row][a:b] for row, a, b in zip(rows.tolist(), start.tolist(), (start + passages + length - 1).tolist())]
            taken = {c: batch.column(c).take(pa.array(rows)) for c in ("doc_id", "text_key")}
            yield pa.RecordBatch.from_pydict(taken | {"start": start, "place": (span & 255).astype(np.int32), "fragment": pa.array(fragments, pa.binary())})

    return run


def _halves(fragments: DataFrame, more: int, length: int) -> DataFrame:
    """Each fragment in two, by whether its passages hold `more` bytes before their anchor or after it.

    These bytes join the anchor, so that fewer fragments share it. Every passage is in one half.
    """
    columns = ("doc_id", "text_key", "start", "place", "fragment")
    before = fragments.withColumn("fragment", F.expr(f"substring(fragment, 1, greatest(place - {more} + {length}, 0))")
                                  ).withColumn("place", F.col("place") - more)
    skipped = F.greatest(F.col("place") - (more - 1), F.lit(0))
    after = fragments.withColumn("skipped", skipped).select(
        "doc_id", "text_key", (F.col("start") + F.col("skipped")).alias("start"), (F.col("place") - F.col("skipped")).alias("place"),
        F.expr("substring(fragment, skipped + 1)").alias("fragment"))
    return before.select(*columns).unionByName(after).filter(F.octet_length("fragment") >= length)


def first_holders(fragments: list[tuple[int, bytes, int, int]], length: int, anchor: int = ANCHOR) -> list[np.ndarray]:
    """For every passage of each fragment, the smallest id among the fragments that hold it.

    A fragment is the hash of its anchor, the bytes around the anchor, the anchor's place among
    them and an id. Passages of `length` bytes are compared only if they hold their fragment's
    anchor, which stands for one number in the suffix array: equal anchors have equal numbers.
    """
    names: dict[int, int] = {}
    numbers: list[int] = []
    for owner, (key, around, place, _) in enumerate(fragments):
        numbers += around[:place]
        numbers.append(names.setdefault(key, len(names) + 256))
        numbers += around[place:]
        numbers.append(owner - len(fragments))  # ends differ, and none equals a byte
    numbers.append(-len(fragments) - 1)
    text = np.array(numbers)
    sizes = np.array([len(around) + 2 for _, around, _, _ in fragments])
    owners = np.repeat(np.arange(len(fragments)), sizes)
    passage = np.arange(len(owners)) - np.repeat(sizes.cumsum() - sizes, sizes)
    whole = passage < sizes[owners] - 1 - (length - anchor)  # enough of the fragment follows

    order = np.array(suffix_array(text)[1:])
    order = order[whole[order]]
    ordered = np.lib.stride_tricks.sliding_window_view(text, length - anchor + 1)[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(1))
    first = np.flatnonzero(new)
    ids = np.array([doc_id for *_, doc_id in fragments])
    smallest = np.empty(len(owners), np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(ids[owners[order]], first), np.diff(np.append(first, len(order))))
    return np.split(smallest[whole], (sizes - 1 - (length - anchor)).cumsum()[:-1])


def _compare(length: int):
    """Adds to each fragment the first holder of each of its passages, or one for all of them if its
    anchor has no other fragment. Rows come sorted by anchor."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("anchor", "around", "place", "first")))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        alone, block, size = [], [], 0
        for _, same in groupby(rows(batches), key=lambda row: row[0]):
            same = list(same)
            if len(same) == 1:
                alone += same
            else:
                block += same
                size += sum(len(row[1]) + ANCHOR for row in same)
            if size > _BLOCK or len(alone) > 20_000:
                yield alone, block
                alone, block, size = [], [], 0
        yield alone, block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for alone, block in blocks(batches):
            held = [[row[3]] for row in alone]
            held += first_holders(block, length) if block else []
            yield pa.RecordBatch.from_pydict({
                "anchor": pa.array([row[0] for row in alone + block], pa.int64()),
                "around": pa.array([row[1] for row in alone + block], pa.binary()),
                "place": pa.array([row[2] for row in alone + block], pa.int32()),
                "held": pa.array(held, pa.list_(pa.int64()))})

    return run


def _removed_runs(found: pa.StructArray, length: int) -> list[list[int]]:
    """Start and end of each run of bytes that the repeated passages cover in a text."""
    bits = found.field("repeated").to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
    hit, passage = np.nonzero(np.unpackbits(bits, axis=1, bitorder="little"))
    starts = np.sort(found.field("start").to_numpy()[hit] + passage)
    apart = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.append(0, apart + 1)], starts[np.append(apart, len(starts) - 1)] + length], 1).tolist()


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, texts = [], [], batch.column("text").to_pylist()
            for text, copy, found in zip(texts, batch.column("copy").to_pylist(), batch.column("found")):
                runs = [[0, len(text)]] if copy else _removed_runs(found.values, length) if found.is_valid else []
                removed.append([{"start": a, "end": b} for a, b in runs])
                ends = [0, *(x for run in runs for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})

    return run


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every row of `docs` without the passages that an earlier document has.

    Texts are taken as UTF-8 bytes, null as empty. A byte goes if it lies in a passage of
    `length` bytes (27 to 89) that also starts in a text with a smaller `doc_id`. Returns
    `doc_id`, `n_bytes`, `removed` (the runs of removed bytes, as `start` and `end`) and `kept`
    (the other bytes; they need not be valid UTF-8).

    Rows that share an id do not take from each other, whether their texts are equal or not. A
    row without an id stays whole and takes nothing from others. Other columns are ignored; an
    empty table gives no rows.
    """
    if not ANCHOR < length < ANCHOR + 64:
        raise ValueError(f"length must lie between {ANCHOR + 1} and {ANCHOR + 63}")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    digests = rows.filter(F.octet_length("text") >= length).select("doc_id", "text_key", F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("doc_id").alias("n")).filter("n > 1")
    copies = stored(digests.join(firsts, "digest").filter("doc_id > first_id").select("doc_id", "text_key").distinct(), "copies")
    of_id = copies.groupBy("doc_id").agg(F.collect_set("text_key").alias("copies"))
    distinct = (rows.filter("doc_id IS NOT NULL").join(of_id, "doc_id", "left")
                .filter("copies IS NULL OR NOT array_contains(copies, text_key)").select("doc_id", "text", "text_key"))

    # rows that share an id share their anchors, which may add fragments but no match that is not there
    found = distinct.mapInArrow(_find_anchors(length), "known boolean, doc_id long, key long, span long")
    like = Window.partitionBy("key")
    shared = F.max("known").over(like) | (F.min("doc_id").over(like) < F.max("doc_id").over(like))
    hits = stored(found.withColumn("shared", shared).filter("shared").groupBy("doc_id")
                  .agg(F.collect_set("span").alias("found")), "shared_anchors")
    whole = F.octet_length("fragment") >= length
    cut = stored(distinct.join(hits, "doc_id").mapInArrow(
        _cut_fragments(length), "doc_id long, text_key long, start long, place int, fragment binary")
        .filter(whole), "fragments")
    around = F.expr(f"overlay(fragment PLACING X'' FROM place + 1 FOR {ANCHOR})")  # the fragment without its anchor
    fragments, width = None, ANCHOR
    while True:
        cut = (cut.withColumn("anchor", F.xxhash64(F.expr(f"substring(fragment, place + 1, {width})")))
               .withColumn("around", around).withColumn("fragment_key", F.xxhash64("place", "around")))
        crowded = stored(cut.select("anchor", "fragment_key").distinct().groupBy("anchor").agg(F.count("*").alias("n"))
                         .filter(F.col("n") > MOST_FRAGMENTS).select("anchor"), "crowded_anchors")
        rest = cut.join(crowded, "anchor", "left_anti")
        fragments = rest if fragments is None else fragments.unionByName(rest)
        if crowded.isEmpty():
            break
        more = (length - width + 1) // 2
        cut = stored(_halves(cut.join(crowded, "anchor", "left_semi"), more, length), "halved_fragments")
        width += more

    passages = (F.octet_length("around") + (ANCHOR - length + 1)).alias("passages")
    compared = stored(fragments.groupBy("anchor", "around", "place").agg(F.min("doc_id").alias("first"))
                      .repartition("anchor").sortWithinPartitions("anchor")
                      .mapInArrow(_compare(length), "anchor long, around binary, place int, held array<long>")
                      .select("anchor", F.xxhash64("place", "around").alias("fragment_key"), "held", passages), "first_holders")
    repeated = F.expr("if(size(held) = 1, if(held[0] < doc_id, shiftleft(1L, passages) - 1, 0L), "
                      "aggregate(sequence(0, size(held) - 1), 0L, "
                      "(bits, i) -> bits | if(held[i] < doc_id, shiftleft(1L, i), 0L)))")
    spans = stored(fragments.select("doc_id", "text_key", "anchor", "fragment_key", "start")
                   .join(compared, ["anchor", "fragment_key"]).select("doc_id", "text_key", "start", repeated.alias("repeated"))
                   .filter("repeated <> 0").groupBy("doc_id", "text_key")
                   .agg(F.collect_list(F.struct("start", "repeated")).alias("found")), "repeated_passages")
    return (rows.join(copies.withColumn("copy", F.lit(True)), ["doc_id", "text_key"], "left").join(spans, ["doc_id", "text_key"], "left")
            .select("doc_id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "found")
            .mapInArrow(_remove(length), "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What all `documents` keep when passages of 50 bytes stay only in the first that holds them."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
