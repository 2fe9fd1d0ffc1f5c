"""Results do not depend on how many shuffle partitions the session uses."""

import pytest

from inkprint.plans import jobs

from .compare import assert_same_rows


@pytest.mark.parametrize("name", ["marker_term_frequency", "author_profiles", "label_token_concat",
                                  "corpus_summary", "hashed_term_counts", "join_tokens"])
def test_same_result_for_any_partitioning(spark, tables_root, name):
    folder = f"{tables_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = getattr(jobs, name)(spark, folder)
            results.append((df.columns, df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    (cols, first), (_, second) = results
    assert_same_rows(first, [tuple(r) for r in second], cols)
