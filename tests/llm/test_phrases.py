"""Phrase mining against plain counting of all phrases. All texts are invented for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inkprint.llm import phrases

SCHEMA = "doc_id long, lang string, text string, n long, phrase string"


def rows():
    rng = random.Random(5)
    made = []
    for i in range(400):
        words = rng.choices(["New", "york", "é", "la", "of", "the", "a-b", "x", "Y", "z\x85", " "], [5, 5, 2, 3, 4, 9, 1, 1, 1, 1, 1], k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for w in words)
        made.append((i, rng.choice(["en", "en", "de", None]), text + rng.choice(["", " in spite of the rain", "ha ha ha ha ha"])))
    return [*made, made[3], (None, "en", None), (900, "fr", ""), (901, "fr", "one two"), (902, "und", "new york " * 3000)]


def plain_counts(made):
    counts, total = defaultdict(Counter), Counter()
    for _, lang, text in made:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts, total


def expected(made, least, best):
    counts, total = plain_counts(made)
    for lang, of in counts.items():
        candidates = {p: a for p, a in of.items() if " " in p and a >= least}
        found = []
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {other} " and len(other) > len(phrase) and 100 * b >= 80 * a for other, b in candidates.items()):
                continue
            words = phrase.split(" ")
            cuts = [(of[" ".join(words[:k])], of[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:best], 1):
            yield lang, rank, phrase.decode(), -a, l, r, total[lang], -score


@pytest.mark.parametrize("least, best, bits", [(30, 2000, 25), (5, 7, 25), (12, 2000, 15)])
def test_phrases_match_plain_counting(spark, monkeypatch, least, best, bits):
    monkeypatch.setattr(phrases, "TABLE_BITS", bits)
    made = rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in made], SCHEMA).repartition(3)
    got = [tuple(r) for r in phrases.collocations(docs, least, best).collect()]
    assert sorted(got) == sorted(expected(made, least, best))


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "_BLOCK", 50)
    texts = [(text or "").encode() for _, _, text in rows()]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"] * (len(texts) // 2), "text": texts[:len(texts) // 2 * 2]})
    pieces = Counter()
    for _, block in phrases._blocks([batch]):
        pieces.update(p for text in block for p in re.split(b"[.,;:!?\n-\r]", text))
    want = Counter(p for text in batch.column("text").to_pylist() for p in re.split(b"[.,;:!?\n-\r]", text))
    pieces.pop(b"", None), want.pop(b"", None)
    assert pieces == want


def test_counts_do_not_depend_on_what_is_proposed(spark):
    made = rows()
    texts = (spark.createDataFrame([(*r, 1, "x") for r in made], SCHEMA).filter("text IS NOT NULL")
             .select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")))
    counts, total = plain_counts(made)
    want = {(lang, p): a for lang, of in counts.items() for p, a in of.items() if a >= 20} | {
        (lang, ""): n for lang, n in total.items() if n}
    odd = spark.createDataFrame([("en", "new york of"), ("en", "never there"), ("de", "new"), ("de", "york")], "lang string, phrase string")
    for proposed in (None, odd):
        got = phrases.frequent_phrases(texts, 20, proposed=proposed).collect()
        assert {(r.lang, r.phrase): r.n for r in got} == want and len(got) == len(want)


def test_what_was_not_proposed_takes_one_more_pass_and_moves_as_hashes(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(phrases, "stored", lambda df, name, real=phrases.stored: kept.append(name) or real(df, name))
    texts = spark.createDataFrame([("en", b"new york of the new york")] * 20, "lang string, text binary")
    odd = spark.createDataFrame([("en", "of")], "lang string, phrase string")
    got = phrases.frequent_phrases(texts, 20, proposed=odd)
    assert got.filter("words = 4").count() == 3 and kept == ["frequent_phrases"] * 2
    nothing = np.zeros(1 << 12, np.uint8)
    found = list(phrases.phrases_in_reach([b"new york of new"], "en", nothing, None, 2))
    assert [(names, len(slots)) for names, _, slots in found] == [([], 4), ([], 0)]


def test_query_over_a_tables_folder(spark, tmp_path):
    made = rows()
    spark.createDataFrame([(*r, 1, "x") for r in made], SCHEMA).write.parquet(f"{tmp_path}/full/documents.parquet")
    got = [tuple(r) for r in phrases.document_phrases(spark, f"{tmp_path}/full").collect()]
    assert sorted(got) == sorted(expected(made, 30, 2000))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert phrases.document_phrases(spark, f"{tmp_path}/none").count() == 0
