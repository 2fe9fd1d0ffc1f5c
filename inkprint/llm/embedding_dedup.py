"""Near-duplicate vectors by lattice hashing.

A few random projections bring every unit vector into eight dimensions, where the nearest
point of the E8 lattice is its cell. Vectors are looked up in their own cell and in the
neighbouring cells that lie closest, in several independent tables. Pairs that meet are
verified by their cosine in double precision.

The more vectors there are, the smaller the cells and the more the tables, so that each vector
meets about as many unrelated ones in a table of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.llm.tables import components, read_table, stored

TABLES = 6  # at least
MISSED = 1e-3  # share of pairs at the lowest cosine that may meet in no table
NEIGHBOURS = 12  # neighbouring cells looked up beside the own one
SEED = 8


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a lattice point to its neighbours."""
    whole = [[(i == a) * s + (i == b) * t for i in range(8)]
             for a, b in combinations(range(8), 2) for s, t in product((1, -1), repeat=2)]
    half = [signs for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(whole + half)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row of `x`."""

    def even(y: np.ndarray) -> np.ndarray:  # nearest whole numbers with an even sum
        point = np.rint(y)
        rest = y - point
        odd = np.flatnonzero(point.sum(1) % 2)
        worst = np.abs(rest[odd]).argmax(1)
        point[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
        return point

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def cells(unit: np.ndarray, table: int, scale: float = 1.0) -> np.ndarray:
    """Numbers of each vector's own cell and of its neighbouring cells, nearest first. Cells are
    `scale` times smaller in each of the eight dimensions."""
    projection = np.random.default_rng([SEED, table, unit.shape[1]]).normal(size=(unit.shape[1], 8))
    x = unit @ projection * scale
    own = nearest_point(x)
    steps = shortest_vectors()
    near = np.argpartition(-(x - own) @ steps.T, NEIGHBOURS, 1)[:, :NEIGHBOURS]
    points = np.concatenate([own[:, None], own[:, None] + steps[near]], 1)
    primes = np.random.default_rng([SEED, table]).integers(1, 1 << 62, 8) | 1
    return (2 * points).astype(np.int64) @ primes + table


def scale_and_tables(vectors: int, dimensions: int, min_cosine: float) -> tuple[float, int]:
    """How much smaller to make the cells for so many vectors of a label, and how many tables are
    then needed, as found by trying on random pairs at `min_cosine`.

    At scale 1 a vector meets one in about 2,500 unrelated ones in a table, and the volume of the
    cells shrinks with the eighth power of the scale; two for each vector are let through.
    """
    scale = max(vectors / 5000, 1.0) ** (1 / 8)
    rng = np.random.default_rng(SEED)
    x, y = rng.normal(size=(2, 2000, max(dimensions, 2)))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(1, keepdims=True) * x
    y = min_cosine * x + (1 - min_cosine ** 2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    apart = []
    for table in range(3):
        a, b = cells(x, table, scale), cells(y, table, scale)
        apart.append(1 - ((a == b[:, :1]) | (b == a[:, :1])).any(1).mean())
    missed = min(max(float(np.mean(apart)), 1e-3), 0.999)
    return scale, max(TABLES, int(np.ceil(np.log(MISSED) / np.log(missed))))


def usable(vector: Column) -> Column:
    """Whether a vector is given, finite in every component and not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def _look_up(scale: float, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            vectors = batch.column("embedding").to_pylist()
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = np.array([vectors[r] for r in rows], float)
                x /= np.abs(x).max(1, keepdims=True)  # keeps squares of huge and tiny numbers in range
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for table in range(tables):
                    found = cells(x, table, scale)
                    yield pa.RecordBatch.from_pydict({
                        "id": np.repeat(ids[rows], NEIGHBOURS + 1), "label": np.repeat(labels[rows], NEIGHBOURS + 1),
                        "cell": found.ravel() + size, "own": np.tile(np.arange(NEIGHBOURS + 1) == 0, len(rows))})

    return run


def _verify(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            sizes = batch.column("x").value_lengths().to_numpy()
            same = sizes == batch.column("y").value_lengths().to_numpy()
            for size in np.unique(sizes[same]):
                rows = np.flatnonzero(same & (sizes == size))
                x, y = (batch.column(c).take(pa.array(rows)).flatten().to_numpy().astype(float).reshape(-1, size) for c in "xy")
                x, y = x / np.abs(x).max(1, keepdims=True), y / np.abs(y).max(1, keepdims=True)
                keep[rows] = (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1)) >= min_cosine
            yield batch.select(["a", "b", "copies_a", "copies_b"]).filter(pa.array(keep))

    return run


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for every row of `vectors`.

    Rows with the same non-null `label` are linked when the cosine of their `embedding`s is at
    least `min_cosine`. `n_links` counts the other rows linked directly, `component_id` is the
    smallest `vec_id` reachable over links, and `kept` marks the row that stands for its group.
    Vectors that are null, zero, of another length, or hold a null or non-finite component
    link with nothing.

    Equal vectors are compared as one, so a vector with very many copies costs no more.
    """
    fit = vectors.select("vec_id", "label", "embedding").filter(F.col("label").isNotNull() & usable(F.col("embedding")))
    classes = stored(fit.groupBy("label", "embedding").agg(F.min("vec_id").cast("long").alias("id"),
                                                          F.count("*").alias("copies")), "distinct_vectors")
    numbered = classes.select("id", F.xxhash64("label").alias("label"), "embedding")
    most = classes.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("size")).agg(F.max("n"), F.max("size")).first()
    look_up = _look_up(*scale_and_tables(most[0] or 0, most[1] or 0, min_cosine))
    found = stored(numbered.mapInArrow(look_up, "id long, label long, cell long, own boolean"), "cells")
    own = found.filter("own").select("label", "cell", F.col("id").alias("other"))
    met = (found.join(own, ["label", "cell"]).filter("id <> other")
           .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    x = classes.select(F.col("id").alias("a"), F.col("embedding").alias("x"), F.col("copies").alias("copies_a"))
    y = classes.select(F.col("id").alias("b"), F.col("embedding").alias("y"), F.col("copies").alias("copies_b"))
    links = stored(met.join(x, "a").join(y, "b").mapInArrow(
        _verify(min_cosine), "a long, b long, copies_a long, copies_b long"), "vector_links")
    linked = (links.select(F.col("a").alias("id"), F.col("copies_b").alias("n"))
              .unionAll(links.select(F.col("b").alias("id"), F.col("copies_a").alias("n")))
              .groupBy("id").agg(F.sum("n").alias("others")))
    groups = components(links).withColumnRenamed("node", "id")
    of_class = classes.join(linked, "id", "left").join(groups, "id", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    rest = vectors.select("vec_id", "label", "embedding").join(of_class, ["label", "embedding"], "left")
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return rest.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                       component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all `embeddings` with the same label, at a cosine of 0.98."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
