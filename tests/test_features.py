"""Marker features, profiles, term statistics and hashing, checked by hand or brute force."""

import struct
from collections import Counter

import pytest

from inkprint.operators import lines as L
from inkprint.operators import profiles as P
from inkprint.operators import terms as M
from inkprint.plans.etl import best_lemmas, lemma_occurrences

MARKERS = "від навіть про які до та як із що під на не для за тому це".split()


@pytest.fixture()
def two_lines(spark):
    return spark.createDataFrame(
        [("a/train/1_x", 1, "train", 1, "Не так, і не для нас."),
         ("a/train/2_y", 1, "train", 2, "Це те, що на часі")],
        "path string, line_no int, split string, label int, text string")


def values(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_marker_counts_and_frequencies(spark, two_lines):
    counted = L.with_marker_counts(two_lines, MARKERS)
    counts = values(L.marker_counts(counted, MARKERS), ["path", "marker"], "c")
    assert counts[("a/train/1_x", "не")] == 2
    assert counts[("a/train/1_x", "що")] == 0
    assert counts[("a/train/2_y", "що")] == 1
    assert len(counts) == 32
    freqs = values(L.marker_frequencies(counted, MARKERS), ["path", "marker"], "value")
    assert freqs[("a/train/1_x", "не")] == pytest.approx(2 / 6)
    assert freqs[("a/train/2_y", "що")] == pytest.approx(1 / 5)
    assert freqs[("a/train/2_y", "від")] == 0.0


def test_feature_report_keeps_all_positions(spark, two_lines):
    rows = {r["path"]: r for r in L.feature_report(two_lines, MARKERS).collect()}
    first = rows["a/train/1_x"]
    assert first["head"] == "не так, і "
    assert len(first["features"]) == 16
    assert first["features"][MARKERS.index("не")] == pytest.approx(3 / 22)
    assert first["features"][MARKERS.index("що")] == pytest.approx(1 / 22)
    second = rows["a/train/2_y"]["features"]
    assert second[MARKERS.index("що")] == pytest.approx(2 / 21)
    assert second[MARKERS.index("від")] == pytest.approx(1 / 21)


def test_inverse_length_of_empty_line(spark):
    df = spark.createDataFrame([("p", 1, "...")], "path string, line_no int, text string")
    row = L.inverse_length(df).first()
    assert (row["n_tokens"], row["inv"]) == (0, 0.0)


def token_rows_of(spark, label_tokens):
    rows = []
    for label, tokens in label_tokens:
        rows += [(f"t/train/{label}_f", i + 1, "train", label, tok) for i, tok in enumerate(tokens)]
    return spark.createDataFrame(rows, "path string, line_no int, split string, label int, token string")


def test_profiles(spark):
    rows = token_rows_of(spark, [(1, "не так і не для нас".split()), (2, "це те що на часі".split())])
    prof = values(P.author_profiles(rows, MARKERS), ["label", "marker"], "value")
    assert prof[(1, "не")] == pytest.approx(3 / 22)
    assert prof[(1, "що")] == pytest.approx(1 / 22)
    assert prof[(2, "що")] == pytest.approx(2 / 21)
    off = values(P.author_profiles(rows, MARKERS, offset=True), ["label", "marker"], "value")
    assert off[(2, "що")] == pytest.approx(2 / 5)
    assert off[(2, "від")] == pytest.approx(1 / 5)
    assert off[(1, "що")] == pytest.approx(1 / 6)


def test_term_frequency_has_no_row_for_unused_marker(spark):
    rows = token_rows_of(spark, [(1, "не так і не для нас".split()), (None, ["не", "Не", " не"])])
    got = values(M.marker_term_frequency(rows, MARKERS), ["label", "marker"], "freq")
    assert got == {(1, "не"): pytest.approx(2 / 6), (1, "для"): pytest.approx(1 / 6),
                   (None, "не"): pytest.approx(1 / 3)}


def test_bags_and_concat_agree(spark):
    rows = token_rows_of(spark, [(1, ["b", "a", "b", "", "c"]), (2, ["z"])])
    extra = spark.createDataFrame([("t/train/1_e", 1, "train", 1, "a")], rows.schema)
    rows = rows.unionByName(extra)
    bags = {r["label"]: (r["tokens"], r["n_tokens"]) for r in M.label_token_bags(rows).collect()}
    assert bags[1] == (["", "a", "a", "b", "b", "c"], 6)
    concat = {r["label"]: r["tokens"] for r in M.label_token_concat(rows).collect()}
    assert concat[1] == ["a", "b", "a", "b", "", "c"]
    assert sorted(concat[1]) == bags[1][0]


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n = len(data) // 4
    for (k,) in struct.iter_unpack("<I", data[: n * 4]):
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n * 4:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_buckets_match_murmur3(spark):
    tokens = ["на", "не", "", "a", "ab", "abc", "abcd", "abcde", "№4-пр", "6,8%", "україни", "на"]
    rows = token_rows_of(spark, [(3, tokens)])
    got = {(r["bucket"], r["n"]) for r in M.hashed_term_counts(rows, 20).collect()}
    expected = Counter(murmur3_32(t.encode("utf-8")) % 20 for t in tokens)
    assert got == set(expected.items())
    assert sum(n for _, n in got) == len(tokens)


def test_frequent_terms_and_vocabulary_estimates(spark):
    words = [f"w{i}" for i in range(300)]
    tokens = ["hot"] * 50 + ["warm"] * 10 + words * 3
    rows = token_rows_of(spark, [(1, tokens)])
    total = len(tokens)
    got = {r["token"]: r["n_est"] for r in M.frequent_terms(rows, 0.01).collect()}
    exact = Counter(tokens)
    assert {t for t, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[t] >= 0.009 * total for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.001 * total for t in got)
    est = M.approx_vocabulary_size(rows).first()
    assert est["n_tokens"] == total
    assert abs(est["distinct_terms"] - len(exact)) <= 0.05 * len(exact)


def test_rate_quantiles_within_rank_error(spark):
    texts = [" ".join(["на"] * k + ["x"] * (10 - k)) for k in range(11)] * 7
    lines = spark.createDataFrame([(f"p{i}", 1, "train", 5, t) for i, t in enumerate(texts)],
                                  "path string, line_no int, split string, label int, text string")
    row = L.marker_rate_quantiles(L.with_marker_counts(lines, MARKERS, ["label"])).first()
    rates = sorted(t.split().count("на") / 10 for t in texts)

    def exact(p):
        import math
        return rates[max(0, math.ceil(p * len(rates)) - 1)]

    for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        assert exact(p - 0.01) <= row[name] <= exact(p + 0.01)
    assert row["n_lines"] == len(texts)


def test_lexicon_lemmas(spark):
    lexicon = spark.createDataFrame(
        [("країни", "країна", 0), ("мали", "мати", 0), ("мали", "малий", 1), ("мали", "мати", 0),
         ("шанс", None, 0), ("ab", "zz", 0), ("ab", "yy", 0)],
        "form string, lemma string, priority int")
    assert {(r["form"], r["lemma"]) for r in best_lemmas(lexicon).collect()} == {
        ("країни", "країна"), ("мали", "мати"), ("ab", "yy")}
    docs = spark.createDataFrame([("d/train/1_a", 1, "Країни мали шанс .")], "path string, label int, text string")
    occ = sorted(lemma_occurrences(docs, lexicon).collect(), key=lambda r: r["pos"])
    assert [r["lemma"] for r in occ] == ["країна", "мати", "шанс", "."]


def test_stand_in_prediction_and_tally(spark):
    lines = spark.createDataFrame(
        [("p", 1, "train", 3, "a b"), ("p", 2, "train", 4, "a b"), ("q", 1, "test", None, "x")],
        "path string, line_no int, split string, label int, text string")
    flagged = L.flag_correct(L.stand_in_prediction(lines))
    assert [r["correct"] for r in flagged.orderBy("path", "line_no").collect()] == [True, False, None]
    tally = {(r["split"], r["correct"]): r["n"] for r in L.correctness_tally(flagged).collect()}
    assert tally == {("train", True): 1, ("train", False): 1, ("test", None): 1}


def test_marker_share_outliers(spark):
    # made-up lines: author 5 mostly writes a few markers per line, one line is all markers
    texts = [" ".join(["на"] * (1 + i % 3) + ["слово"] * 7) for i in range(30)] + ["на не що на не що"]
    lines = spark.createDataFrame([(f"p{i}", 1, "train", 5, t) for i, t in enumerate(texts)]
                                  + [("q", 1, "test", None, "на на на")],
                                  "path string, line_no int, split string, label int, text string")
    out = L.marker_share_outliers(L.with_marker_counts(lines, MARKERS, ["label"])).collect()
    assert [r["path"] for r in out] == ["p30"]
    low, high = out[0]["low"], out[0]["high"]
    shares = [t.split().count("на") / len(t.split()) for t in texts[:30]]
    assert all(low <= s <= high for s in shares) and out[0]["share"] == 1.0


def test_token_positions_spell_out_the_joined_sequences(spark):
    rows = spark.createDataFrame(
        [("b", 1, 1, "x"), ("b", 2, 1, "y"), ("a", 2, 1, "z"), ("a", 1, 1, "x"), ("c", 1, 2, "w"), ("d", 1, None, "v"),
         ("a", 1, 1, "a")], "path string, line_no int, label int, token string")
    got = sorted((r.label or 0, r.position, r.token) for r in M.label_token_positions(rows).collect())
    assert got == sorted((r.label or 0, i, t) for r in M.label_token_concat(rows).collect() for i, t in enumerate(r.tokens))
