"""Merkle manifest of a dataset: one digest per tree and overall, and a proof for every row.

Each row's leaf is a digest of its fields. The leaves of a tree stand in a fixed order; every
`FANOUT` neighbours are digested into one node of the next level until one is left, and the
trees' last nodes form a tree of their own with the overall root.

Only every `STORED`-th level is written. To prove rows, each stored level is taken in aligned
subtrees: the levels between are worked out again from the subtree's lowest nodes, the siblings
on each path are read off, and the rest is dropped. No task sees more than one subtree's nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkprint.llm.tables import id_remainder, read_table, stored

FANOUT = 8
STORED = 3
_SUBTREE = FANOUT ** STORED
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(**changed: Column) -> Column:
    """Digest of a row: its `FIELDS` one after the other, each as `-` if null, else as its
    length in bytes, a colon and its value. `changed` replaces fields by other values."""
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""

    def up(node: Column, level: Column) -> Column:
        left = F.slice(level["siblings"], F.lit(1), level["at"])
        right = F.slice(level["siblings"], level["at"] + 1, F.lit(FANOUT))
        return F.sha2(F.concat(F.array_join(left, ""), node, F.array_join(right, "")), 256)

    return F.aggregate(path, digest, up)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds `place`, the node's place in its `tree` by `order`, and `total`, the tree's nodes."""
    keys = ["tree", *order]
    rows = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("row", F.monotonically_increasing_id()), "sorted_nodes")
    part = F.shiftright("row", 33).alias("part")  # the upper bits of such a number name the partition
    counts = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return (rows.withColumn("part", part).join(starts, ["tree", "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


def _up(nodes: str) -> Column:
    """The next level of an array of nodes; a single node that is the whole tree stays."""
    return F.expr(f"transform(sequence(0, (size({nodes}) - 1) div {FANOUT}), "
                  f"i -> sha2(array_join(slice({nodes}, i * {FANOUT} + 1, {FANOUT}), ''), 256))")


def _subtrees(level: DataFrame) -> DataFrame:
    """One row per aligned subtree: its `rows` in order, and its nodes `level0` and up."""
    row = F.struct("place", *(c for c in level.columns if c not in ("tree", "place", "total")))
    subtrees = (level.groupBy("tree", F.expr(f"place div {_SUBTREE}").alias("parent"), "total")
                .agg(F.array_sort(F.collect_list(row)).alias("rows")).withColumn("level0", F.col("rows.node")))
    for height in range(STORED):
        below = f"level{height}"
        subtrees = subtrees.withColumn(f"level{height + 1}", F.when(F.col("total") > FANOUT ** height, _up(below))
                                       .otherwise(F.col(below)))
    return subtrees


@dataclass(frozen=True)
class Manifest:
    """Stored levels from the leaves up; the last one holds one node for each tree."""

    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """`tree` and `node`, the last node of each tree."""
        return self.levels[-1].select("tree", "node")

    def proofs(self, above: DataFrame | None = None) -> DataFrame:
        """The rows of the lowest level with `tree` and `path`: per level the node's place among
        its siblings and the siblings. `above` holds `tree` and the `path` that goes on from its
        last node."""
        none = F.expr("CAST(array() AS array<struct<at: int, siblings: array<string>>>)")
        found = self.roots().select("tree", F.lit(0).cast("long").alias("parent"), none.alias("above"))
        if above:
            found = found.drop("above").join(above.withColumnRenamed("path", "above"), "tree")
        for level in reversed(self.levels[:-1]):
            steps = []
            for height in range(STORED):
                at, nodes = f"i div {FANOUT ** height}", f"level{height}"
                run = f"slice({nodes}, ({at}) div {FANOUT} * {FANOUT} + 1, {FANOUT})"
                own = f"CAST(({at}) % {FANOUT} AS int)"
                steps.append(f"if(total > {FANOUT ** height}, array(named_struct('at', {own}, 'siblings', "
                             f"concat(slice({run}, 1, {own}), slice({run}, {own} + 2, {FANOUT})))), array())")
            proved = F.expr(f"transform(rows, (row, i) -> struct(row, concat({', '.join(steps)}, above) AS path))")
            found = (_subtrees(level).join(found, ["tree", "parent"]).select("tree", F.explode(proved).alias("proved"))
                     .select("tree", "proved.row.*", F.col("proved.path").alias("above"))
                     .withColumnRenamed("place", "parent"))
        return found.withColumnRenamed("above", "path").drop("parent")


def build(nodes: DataFrame, *order: str) -> Manifest:
    """Manifest of `nodes`: columns `tree` (a string that is not null), `node` (a digest), and
    others that stay with the leaves. In each tree, leaves stand by `order`, then by digest."""
    levels = [stored(_placed(nodes, *order, "node"), "level_0")]
    while len(levels) == 1 or levels[-1].filter("total > 1").limit(1).count():
        above = _subtrees(levels[-1]).select("tree", F.col("parent").alias("place"), F.col(f"level{STORED}")[0].alias("node"),
                                             F.expr(f"(total + {_SUBTREE - 1}) div {_SUBTREE}").alias("total"))
        levels.append(stored(above, f"level_{STORED * len(levels)}"))
    return Manifest(levels)


def proved_rows(docs: DataFrame, **carried: Column) -> DataFrame:
    """`doc_id`, `leaf`, `subroot`, `root` and `path` of every row of `docs`, one tree per `lang`.

    Leaves stand by `doc_id`, without one first; rows that share an id stand by digest, and equal
    rows are leaves of their own. The trees' order is that of the languages' UTF-8 bytes, null
    first. `path` leads from the leaf to `root`: see `fold`. `carried` adds columns worked out
    from the rows. Texts are digested whole; columns not among `FIELDS` are ignored; an empty
    table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # keeps null apart from an empty name
    leaves = build(docs.select(tree.alias("tree"), "doc_id", leaf().alias("node"),
                               *(c.alias(name) for name, c in carried.items())), "doc_id")
    subroots = leaves.roots().withColumnRenamed("tree", "name")
    whole = build(subroots.select(F.lit("").alias("tree"), "name", "node"), "name")
    root = whole.roots().select(F.col("node").alias("root"), F.lit("").alias("tree"))
    above = whole.proofs().join(root, "tree").select(F.col("name").alias("tree"), "path", F.col("node").alias("subroot"), "root")
    proofs = leaves.proofs(above.select("tree", "path"))
    return (proofs.join(above.drop("path"), "tree")
            .select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "path", *carried))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of `documents` with every row's proof, tried on a copy in which a third of the
    rows, chosen by their id, have their text lower-cased."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.when(id_remainder("doc_id", 3) == 0, leaf(text=lowered)).otherwise(leaf())
    siblings = F.array_join(F.flatten(F.col("path.siblings")), "")
    folded = fold(F.col("found"), F.col("path"))
    return proved_rows(read_table(spark, folder, "documents"), found=found).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
