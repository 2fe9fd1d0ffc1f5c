"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

For every distinct fingerprint the Hamming distances to a fixed set of reference
fingerprints are worked out first. Two fingerprints that differ in at most two bits have
nearly the same row in this table, so only fingerprints with such rows meet, and the few
that do are verified bit by bit.

The references are zero and sixteen fingerprints of four neighbouring set bits each. The
distance to such a reference, taken from that to zero, gives the number of bits set in its
group. Two differing bits change these sixteen counts by two at most in sum, so a third row
of counts lies within one step of both: every fingerprint is filed under its own counts and
all rows one step away, and two that belong together share a file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.llm.tables import components, read_table, stored, words

GROUPS = 16
REFERENCES = [0xF << 4 * g for g in range(GROUPS)]
# Files with more members than this are not compared pair by pair; see `_links_in_full_files`.
MAX_COMPARED = 32
_AT_ONCE = 1 << 16  # shingles whose bits are counted together


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """SimHash of the text's shingles of `size` words, repeats included; 0 without a word."""
    found = words(text)
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size)))) if len(found) >= size else [b" ".join(found)]
    n = max(len(found) - size + 1, 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8", n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _AT_ONCE):
        part = hashes[start:start + _AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _row_key() -> Column:
    """Tells rows with the same `doc_id`, or with none, apart by their text."""
    return F.xxhash64("doc_id", "text")


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """`doc_id`, `fingerprint` (a 64-bit pattern held in a signed long) and `row_key` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, size) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()),
                                              "fingerprint": np.array(found, np.uint64).view(np.int64),
                                              "row_key": batch.column("row_key")})

    return docs.select("doc_id", "text", _row_key().alias("row_key")).mapInArrow(
        run, "doc_id long, fingerprint long, row_key long")


def _files(fingerprint: Column) -> Column:
    """Keys of the files of a fingerprint: its sixteen counts, four bits each, and all
    counts one step away."""
    to_zero = F.bit_count(fingerprint)
    counts = [((to_zero - F.bit_count(fingerprint.bitwiseXOR(F.lit(_signed(r)))) + 4) / 2).cast("long")
              for r in REFERENCES]
    own = F.lit(0).cast("long")
    for g, count in enumerate(counts):
        own = own.bitwiseOR(F.shiftleft(count, 4 * g))
    steps = [own]
    for g, count in enumerate(counts):
        one = F.lit(_signed(1 << 4 * g))
        steps += [F.when(count < 4, own + one), F.when(count > 0, own - one)]
    return F.array_compact(F.array(*steps))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def links(distinct: DataFrame) -> DataFrame:
    """Links `a`, `b` between distinct values of `fingerprint` that differ in one or two bits.

    Every such pair is joined by a chain of returned links, each of which is a true one.
    """
    filed = stored(distinct.select("fingerprint", F.explode(_files(F.col("fingerprint"))).alias("file")),
                   "fingerprint_files")
    sizes = filed.groupBy("file").agg(F.count("*").alias("n")).filter("n > 1")
    shared = filed.join(sizes, "file")
    together = (shared.filter(F.col("n") <= MAX_COMPARED)
                .groupBy("file").agg(F.collect_list("fingerprint").alias("members")))
    pairs = (together.select("members", F.explode("members").alias("a"))
             .select("a", F.explode("members").alias("b"))
             .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)))
    full = shared.filter(F.col("n") > MAX_COMPARED).select("fingerprint").distinct()
    return pairs.unionAll(_links_in_full_files(full)).distinct()


def _links_in_full_files(distinct: DataFrame) -> DataFrame:
    """The same links with single set bits as references, for fingerprints in crowded files.

    These distances tell every bit, so the rows one step away are the fingerprints with one
    bit changed, and members of a file differ in two bits at most: linking each to the
    smallest is enough, and no file has more than 65 members.
    """
    changed = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << i)))
                                              for i in range(64)])
    filed = distinct.select("fingerprint", F.explode(changed).alias("file"))
    members = filed.groupBy("file").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)
    return (members.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
            .filter("a < b"))


def _components(found: DataFrame) -> DataFrame:
    """`fingerprint`, `component` and `first` for every distinct fingerprint of `found`.

    `first` is the row with the smallest `doc_id`, one without an id only if no other is there.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = stored(found.groupBy("fingerprint").agg(F.min(order).alias("first")), "first_of_fingerprint")
    groups = components(links(first))
    return first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, size: int = 3) -> DataFrame:
    """`doc_id`, `fingerprint` and `component_id` for every row of `docs`.

    Documents are linked when their fingerprints differ in at most two bits; `component_id`
    is the smallest `doc_id` reachable over links. Texts that are null or hold no word have
    fingerprint 0 and are linked like any other. Other columns are ignored.
    """
    found = stored(fingerprints(docs, size), "fingerprints")
    # components are numbered by fingerprint; their smallest document names them
    of_print = _components(found)
    named = of_print.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    names = of_print.join(named, "component").select("fingerprint", "component_id")
    return found.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, size: int = 3) -> DataFrame:
    """The rows of `docs`, all columns, without near-duplicates: one row of each group stays.

    That is the row with the smallest `doc_id`, then the smallest fingerprint. A row without an
    id stays if no row of its group has one. Different texts that share an id are rows of their
    own; rows that repeat both id and text stay as one.
    """
    of_print = _components(stored(fingerprints(docs, size), "fingerprints"))
    order = F.struct("first.no_id", "first.doc_id", "fingerprint", "first.row_key")
    id_or_zero = F.coalesce("doc_id", F.lit(0)).cast("long").alias("id")  # the key tells null from 0
    kept = (of_print.groupBy("component").agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.row_key")
            .select(id_or_zero, "row_key"))
    rows = docs.select(id_or_zero, _row_key().alias("row_key"), F.struct("*").alias("row"))
    return rows.dropDuplicates(["id", "row_key"]).join(kept, ["id", "row_key"], "left_semi").select("row.*")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of `documents`."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
