"""The dataset manifest against a plain computation of all its trees. All rows are invented."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from inkprint.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, node string, tree long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """All levels of a tree, from its leaves to its root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def walk(levels, at):
    for level in levels[:-1]:
        first = at // 8 * 8
        yield level[first:at], level[at + 1:first + 8]
        at //= 8


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    ordered = {x: sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for x in langs}
    trees = {x: tree([leaf(r) for r in ordered[x]]) for x in langs}
    top = tree([trees[x][-1][0] for x in langs])
    for number, lang in enumerate(langs):
        for at, row in enumerate(ordered[lang]):
            steps = [*walk(trees[lang], at), *walk(top, number)]
            tampered = row[0] is not None and row[4] and zlib.crc32(str(row[0]).encode()) % 3 == 0
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]) if tampered else row[4]
            node = leaf((*row[:4], text))
            for left, right in steps:
                node = digest(*left, node, *right)
            yield (row[0], leaf(row), trees[lang][-1][0], top[-1][0], digest(*(s for pair in steps for side in pair for s in side)),
                   node, node == top[-1][0])


def rows(sizes):
    rng = random.Random(2)
    made = [(i * 7 % 10_007, rng.choice(["a", None, "é"]), lang, rng.choice([None, i]), rng.choice(["Ab É", "ab", "", None, "Zz" * 50]))
            for lang, size in sizes.items() for i in range(size)]
    return [*made, made[0], (None, None, None, None, None), (3, "x", "", 1, "one"), (3, "x", "", 1, "Two")]


@pytest.mark.parametrize("sizes", [{"en": 1100, "de": 65, None: 8, "é": 1}, {str(i): 2 for i in range(70)}, {"en": 3}])
def test_roots_and_proofs_match_a_plain_computation(spark, tmp_path, sizes):
    made = rows(sizes)
    spark.createDataFrame([(*r, "x", 1) for r in made], SCHEMA).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(repr, map(tuple, manifest.document_proofs(spark, str(tmp_path)).collect())))
    assert got == sorted(map(repr, expected(made)))


def test_a_single_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, None, None, 2, "One", "x", 1)], SCHEMA)
    row, = manifest.proved_rows(docs, again=F.lit(1)).collect()
    assert row.leaf == row.subroot == row.root == leaf((1, None, None, 2, "One")) and row.path == [] and row.again == 1


def test_an_empty_table_has_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert manifest.document_proofs(spark, str(tmp_path)).count() == 0
