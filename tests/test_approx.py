"""The approximate per-author queries stay within their error bounds on the sf0.01 tables,
checked against exact counts computed by brute force."""

import math
from collections import Counter, defaultdict

import pytest

from inkprint.plans import jobs
from inkprint.plans.tables import Tables


@pytest.fixture(scope="module")
def token_rows(spark, tables_root):
    return jobs.scan_token_files(spark, f"{tables_root}/sf0.01").select("label", "token").collect()


def test_vocabulary_size_within_five_percent(spark, tables_root, token_rows):
    exact = defaultdict(set)
    totals = Counter()
    for r in token_rows:
        exact[r["label"]].add(r["token"])
        totals[r["label"]] += 1
    got = jobs.approx_author_vocabulary_size(spark, f"{tables_root}/sf0.01").collect()
    assert {r["label"] for r in got} == set(exact)
    for r in got:
        assert r["n_tokens"] == totals[r["label"]]
        assert abs(r["distinct_terms"] - len(exact[r["label"]])) <= 0.05 * len(exact[r["label"]])


def test_heavy_hitters(spark, tables_root, token_rows):
    counts = defaultdict(Counter)
    for r in token_rows:
        counts[r["label"]][r["token"]] += 1
    got = defaultdict(dict)
    for r in jobs.approx_frequent_terms(spark, f"{tables_root}/sf0.01").collect():
        got[r["label"]][r["token"]] = (r["n_est"], r["total"])
    for label, c in counts.items():
        total = sum(c.values())
        must = {t for t, n in c.items() if n >= 0.01 * total}
        assert must <= set(got[label])
        for t, (n_est, tot) in got[label].items():
            assert tot == total
            assert c[t] >= 0.009 * total
            assert abs(n_est - c[t]) <= 0.001 * total


def test_rate_quantiles(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    markers = set(Tables(spark, folder).markers("frequency"))
    rates = defaultdict(list)
    for r in jobs.regex_tokenize(spark, folder).join(jobs.scan_lines(spark, folder), ["path", "line_no"]).collect():
        if r["tokens"]:
            rates[r["label"]].append(sum(t in markers for t in r["tokens"]) / len(r["tokens"]))
    got = {r["label"]: r for r in jobs.approx_marker_rate_quantiles(spark, folder).collect()}
    assert set(got) == set(rates)
    for label, values in rates.items():
        values.sort()

        def exact(p):
            return values[min(len(values) - 1, max(0, math.ceil(p * len(values)) - 1))]

        assert got[label]["n_lines"] == len(values)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            assert exact(p - 0.01) <= got[label][name] <= exact(p + 0.01)
