"""Approximate nearest neighbours with a graph built by NN-descent.

Every vector keeps links to the nearest others it has met, at first in random groups. A round
then joins each vector with its neighbours and with those that have it as a neighbour, and
introduces them to each other, since neighbours of neighbours tend to be close. Two that both
met before are not introduced again, so rounds get cheaper until hardly a link changes. A
query walks the finished graph greedily: it looks at the neighbours of the best vectors found
so far until no better one turns up. Both work on vectors rounded to a byte per component;
answers are ranked by the exact distance.

Equal vectors share one place in the graph, so copies cost nothing however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkprint.llm.embedding_dedup import usable
from inkprint.llm.tables import read_table, stored

NEIGHBOURS = 24  # links of each vector, and at most as many to it that are followed back
FIRST_GROUP, FIRST_ROUNDS = 1000, 4
INTRODUCED = 8  # new neighbours that a member takes from one introduction
SETTLED = 0.02  # the graph is finished when a round replaces a smaller share of its links
BEAM = 400  # vectors a query keeps while it walks


def pack(vector: np.ndarray) -> bytes:
    """A vector as one 32-bit scale and a signed byte per component."""
    scale = np.float32(np.abs(vector).max() / 127)
    return scale.tobytes() + np.rint(vector / max(scale, np.float32(1e-38))).astype(np.int8).tobytes()


def unpack(codes: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    return raw[:, 4:].view(np.int8) * np.ascontiguousarray(raw[:, :4]).view(np.float32)


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T, 0)


def _nearest(ids: np.ndarray, far: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` nearest of `ids`, each once, nearest first and smaller ids first in a tie."""
    order = np.lexsort((ids, far))
    ids, far = ids[order], far[order]
    first = np.sort(np.unique(ids, return_index=True)[1])[:k]
    return ids[first], far[first]


def _introduce(taken: int):
    """For groups of vectors: links from each member to its `taken` nearest others.

    Only links that are shorter than the member's `worst` count, and only those between two
    members of which one is `fresh`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
            for members in batch.column("members"):
                values = members.values
                ids, fresh = values.field("id").to_numpy(), values.field("fresh").to_numpy(zero_copy_only=False)
                x = unpack(values.field("code").to_pylist())
                far = _distances(x, x).astype(np.float32)
                near = (far < values.field("worst").to_numpy()[:, None]) & (fresh[:, None] | fresh)
                np.fill_diagonal(near, False)
                far[~near] = np.inf
                if taken < len(ids):
                    other = np.argpartition(far, taken, 1)[:, :taken]
                    far = np.take_along_axis(far, other, 1)
                else:
                    other = np.broadcast_to(np.arange(len(ids)), far.shape)
                row, place = np.nonzero(far < np.inf)
                found.append((ids[row], ids[other[row, place]], far[row, place]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "other", "far"])

    return run


def _introduced(groups: DataFrame, taken: int) -> DataFrame:
    """New links from rows `spot`, `id`, `code`, `worst`, `fresh`, met by `spot`."""
    members = groups.groupBy("spot").agg(F.collect_list(F.struct("id", "code", "worst", "fresh")).alias("members"))
    return members.select("members").mapInArrow(_introduce(taken), "id long, other long, far float").withColumn(
        "fresh", F.lit(True))


def _shortest(links: DataFrame) -> DataFrame:
    """The shortest links of each `id`, each once; those that it had before are not `fresh`."""
    place = F.row_number().over(Window.partitionBy("id").orderBy("far", "other"))
    once = links.repartition("id").groupBy("id", "other").agg(F.min("far").alias("far"), F.min("fresh").alias("fresh"))
    return once.withColumn("place", place).filter(F.col("place") <= NEIGHBOURS).drop("place")


def _around(links: DataFrame) -> DataFrame:
    """Rows `spot`, `id`, `fresh`: the neighbours of each vector, and the nearest that have it as one."""
    place = F.row_number().over(Window.partitionBy("other").orderBy("far", "id"))
    back = links.withColumn("place", place).filter(F.col("place") <= NEIGHBOURS)
    both = links.select(F.col("id").alias("spot"), F.col("other").alias("id"), "fresh").unionAll(
        back.select(F.col("other").alias("spot"), "id", "fresh"))
    return both.repartition("spot").groupBy("spot", "id").agg(F.max("fresh").alias("fresh"))


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [pack(np.array(v, np.float32)) for v in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "code": pa.array(codes, pa.binary())})


def build_graph(codes: DataFrame) -> DataFrame:
    """Links `id`, `other`, `far` to near neighbours for the vectors `id`, `code`."""
    n = codes.count()
    groups = max(1, round(n / FIRST_GROUP))
    no_limit = F.lit(float("inf")).cast("float")
    spot = [F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(groups)) * FIRST_ROUNDS + turn for turn in range(FIRST_ROUNDS)]
    first = codes.select(F.explode(F.array(*spot)).alias("spot"), "id", "code", no_limit.alias("worst"),
                         F.lit(True).alias("fresh"))
    links = stored(_shortest(_introduced(first, NEIGHBOURS)).withColumn("fresh", F.lit(True)), "neighbour_links")
    while links.filter("fresh").count() > SETTLED * n * NEIGHBOURS:
        worst = links.groupBy("id").agg(F.when(F.count("*") < NEIGHBOURS, no_limit).otherwise(F.max("far")).alias("worst"))
        known = codes.join(worst, "id")
        spots = _around(links).withColumn("news", F.max("fresh").over(Window.partitionBy("spot"))).filter("news")
        spots = spots.select("spot", "id", "fresh").unionAll(
            links.select(F.col("id").alias("spot"), "id", F.lit(False).alias("fresh")).distinct())
        met = _introduced(spots.join(known, "id"), INTRODUCED)
        links = stored(_shortest(links.withColumn("fresh", F.lit(False)).unionAll(met)), "neighbour_links")
    return links


def _step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds newly met vectors to those a query has found; `seen` are the ones looked at."""
    for batch in batches:
        rows = []
        for query, code, ids, far, seen, met in zip(*(batch.column(c) for c in (
                "query", "code", "ids", "far", "seen", "met"))):
            found = ids.values.to_numpy(), far.values.to_numpy()
            if met.is_valid:
                new = met.values
                new_far = _distances(unpack([code.as_py()]), unpack(new.field("code").to_pylist()))[0]
                found = _nearest(np.append(found[0], new.field("id").to_numpy()),
                                 np.append(found[1], new_far.astype(np.float32)), BEAM)
            rows.append((query.as_py(), code.as_py(), *found, np.union1d(seen.values.to_numpy(), ids.values.to_numpy())))
        yield pa.RecordBatch.from_pydict({
            n: pa.array([r[i] for r in rows], kind) for i, (n, kind) in enumerate((
                ("query", pa.int64()), ("code", pa.binary()), ("ids", pa.list_(pa.int64())),
                ("far", pa.list_(pa.float32())), ("seen", pa.list_(pa.int64()))))})


def _walk(queries: DataFrame, codes: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs `query`, `id` of near vectors, the query's own among them, for each `id` of `queries`."""
    around = stored(_around(links).select("spot", "id"), "neighbour_graph")
    own = links.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("far", "other"))).alias("own"))
    nothing = F.array().cast("array<struct<far:float,other:bigint>>")
    found = (queries.join(codes, "id").join(own, "id", "left").withColumn("own", F.coalesce("own", nothing))
             .select(F.col("id").alias("query"), "code", F.col("own.other").alias("ids"), F.col("own.far").alias("far"),
                     F.array("id").alias("seen")))
    while True:
        found = stored(found, "walks")
        ahead = found.select("query", F.explode(F.array_except("ids", "seen")).alias("spot"))
        if ahead.isEmpty():
            break
        met = (ahead.join(around, "spot").filter("id <> query").select("query", "id").distinct().join(codes, "id")
               .groupBy("query").agg(F.collect_list(F.struct("id", "code")).alias("met")))
        found = found.join(met, "query", "left").mapInArrow(
            _step, "query long, code binary, ids array<long>, far array<float>, seen array<long>")
    return found.select("query", F.explode(F.concat("ids", F.array("query"))).alias("id"))


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The `k` nearest other rows of `vectors` for the rows that meet `is_query`.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`, the Euclidean distance of the
    `embedding`s; the smaller `vec_id` comes first in a tie. Vectors that are null, zero or
    hold a null or non-finite component take no part, nor do those of another length than
    most. Of rows that repeat a `vec_id`, one counts.
    """
    fit = vectors.filter(usable(F.col("embedding"))).withColumn("asked", is_query).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), "asked")
    sizes = fit.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    fit = stored(fit.filter(F.size("vector") == (sizes[0]["size"] if sizes else 0)).dropDuplicates(["id"]), "vectors")
    # of equal vectors, the first stands for all; no answer needs more than the first k + 1
    distinct = stored(fit.groupBy("vector").agg(F.min("id").alias("id")), "distinct_vectors")
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    firsts = fit.select("id", "vector", order.alias("place")).filter(F.col("place") <= k + 1)
    copies = firsts.select(F.col("id").alias("vec_id"), "vector").join(distinct, "vector").select("id", "vec_id")
    asked = stored(fit.filter("asked").select(F.col("id").alias("query_id"), "vector").join(distinct, "vector")
                   .select("query_id", F.col("id").alias("query")), "queries")
    codes = stored(distinct.mapInArrow(_encode, "id long, code binary"), "vector_codes")

    pairs = _walk(asked.select(F.col("query").alias("id")).distinct(), codes, build_graph(codes))
    distance = F.sqrt(F.aggregate(F.zip_with("x", "vector", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b))
    near = (pairs.join(distinct.select(F.col("id").alias("query"), F.col("vector").alias("x")), "query")
            .join(distinct, "id").select("query", "id", distance.alias("score")))
    place = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    near = near.withColumn("place", place).filter(F.col("place") <= k + 1).join(copies, "id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (asked.join(near, "query").filter("vec_id <> query_id").withColumn("rank", rank)
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth of `embeddings`, searched among all."""
    return search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
