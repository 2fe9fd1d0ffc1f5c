"""Removal of repeated passages against a plain search. All texts are invented for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from inkprint.llm import repeats
from inkprint.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, first long, kept string"


def invented(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(words))


def odd_rows():
    passage = invented("shared", 30)
    rows = [(i, invented(i, 20) + passage[i % 40:] + invented(-i, 10)) for i in range(1, 90)]
    rows += [(200 + i, passage[:49] if i % 2 else passage[:50]) for i in range(4)]
    rows += [(300, None), (301, ""), (302, "x" * 49), (303, "x" * 120), (304, "x" * 60), (305, "ab" * 70), (306, "b" + "ab" * 60)]
    rows += [(400 + i, rows[7][1]) for i in range(5)] + [rows[3], (5, passage * 2), (None, passage), (None, None)]
    rows += [(500, invented("long", 20_000)), (501, invented("long", 20_000)[70_000:] + passage), (-3, passage[5:])]
    return rows


def plain_search(rows, length):
    """Removed runs and kept bytes of each row, by looking up every passage in a dictionary."""
    first = {}
    for doc_id, text in rows:
        text = (text or "").encode()
        for i in range(len(text) - length + 1) if doc_id is not None else ():
            passage = text[i:i + length]
            first[passage] = min(doc_id, first.get(passage, doc_id))
    for doc_id, text in rows:
        text = (text or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1) if doc_id is not None else ():
            if first[text[i:i + length]] < doc_id:
                gone[i:i + length] = b"\1" * length
        runs = len(bytes(gone).replace(b"\0", b" ").split())
        yield doc_id, len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(1)
    for _ in range(3000):
        numbers = [rng.randint(1, rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 14))] + [0]
        assert suffix_array(np.array(numbers)) == sorted(range(len(numbers)), key=lambda i: numbers[i:])
    text = invented("text", 3000).encode() + b"\0"
    assert suffix_array(np.frombuffer(text, np.uint8)) == sorted(range(len(text)), key=lambda i: text[i:i + 200])


@pytest.mark.parametrize("length, most", [(50, 2000), (50, 3), (33, 2000)])
def test_removed_passages_match_a_plain_search(spark, monkeypatch, length, most):
    monkeypatch.setattr(repeats, "MOST_FRAGMENTS", most)
    rows = odd_rows()
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA).repartition(5)
    got = sorted((repr(r.doc_id), r.n_bytes, sum(x.end - x.start for x in r.removed), len(r.removed), bytes(r.kept))
                 for r in repeats.without_repeats(docs, length).collect())
    assert got == sorted((repr(row[0]), *row[1:]) for row in plain_search(rows, length))


def test_fragments_of_a_common_anchor_are_halved(spark):
    """Halves hold every passage once, so a common anchor makes two rows of a fragment, not one for each passage."""
    made = [(i, 0, 100, place, invented(i, 40).encode()[:50 + more]) for i, (place, more) in enumerate([(24, 24), (20, 20), (3, 3), (24, 0), (0, 0), (12, 5)])]
    whole = spark.createDataFrame(made, "doc_id long, text_key long, start long, place int, fragment binary")
    halves = repeats._halves(whole, 12, 50).collect()
    assert len(halves) <= 2 * len(made)
    assert sorted((r.doc_id, r.start + i, bytes(r.fragment[i:i + 50])) for r in halves for i in range(len(r.fragment) - 49)) == [
        (i, start + j, text[j:j + 50]) for i, _, start, _, text in made for j in range(len(text) - 49)]
    for r in halves:  # the longer anchor lies within each passage
        assert len(r.fragment) - 50 <= r.place <= 50 - 38


def test_fragments_move_without_their_anchors(spark, monkeypatch):
    plans, stored = {}, repeats.stored

    def planned(df, name):
        plans[name] = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        return stored(df, name)

    monkeypatch.setattr(repeats, "stored", planned)
    repeats.without_repeats(spark.createDataFrame([(*row, 7, "x") for row in odd_rows()], SCHEMA))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans["first_holders"])
    assert moved and not any("fragment#" in columns for columns in moved)


def test_long_texts_are_searched_across_the_cuts(monkeypatch):
    monkeypatch.setattr(repeats, "_AT_ONCE", 64)
    texts = [invented("cut", 60).encode(), b"", b"short", invented("more", 40).encode()]
    seen = {(text, start + i) for text, _, starts, passages, _ in repeats.anchors(texts, 50)
            for text, start, n in zip(text.tolist(), starts.tolist(), passages.tolist()) for i in range(n)}
    assert seen == {(t, i) for t, text in enumerate(texts) for i in range(len(text) - 49)}


@pytest.mark.parametrize("length, share", [(50, 0.066), (89, 0.029)])
def test_neighbouring_passages_share_anchors(length, share):
    """By hash alone, two in `length` - 24 places would be anchors."""
    text = invented("anchors", 20_000).encode()
    assert sum(len(starts) for _, _, starts, _, _ in repeats.anchors([text], length)) < share * len(text)


def test_query_over_a_tables_folder(spark, tmp_path):
    rows = odd_rows()
    spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA).write.parquet(f"{tmp_path}/full/documents.parquet")
    got = sorted(map(repr, map(tuple, repeats.documents_without_repeats(spark, f"{tmp_path}/full").collect())))
    assert got == sorted(repr((*row[:4], hashlib.sha256(row[4]).hexdigest())) for row in plain_search(rows, 50))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert repeats.documents_without_repeats(spark, f"{tmp_path}/none").count() == 0


def test_steps_leave_no_shuffled_rows_behind(spark, tmp_path):
    """Only what the result itself still reads may stay on the disks between the steps."""
    def shuffled():
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in manager.getAllFiles().mkString("\n").split("\n") if name.endswith(".data")}

    docs = spark.createDataFrame([(*row, 7, "x") for row in odd_rows()], SCHEMA)
    before = shuffled()
    repeats.without_repeats(docs)
    assert shuffled() <= before
