"""Physical-plan properties the jobs rely on at scale, checked on the sf0.01 tables."""

import re

import pytest

from inkprint.plans import embeddings, etl, jobs
from inkprint.plans.tables import Tables
from inkprint.sources import articles as A


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/sf0.01"


def test_marker_filter_reaches_the_scan(spark, folder):
    plan = physical(jobs.filter_markers(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*In\(token", plan)


def test_newest_version_is_limited_before_the_shuffle(spark, folder):
    plan = physical(A.scan_lines(Tables(spark, folder).article_files()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_validation_shuffles_no_file_content(spark, folder):
    plan = physical(etl.check_deliveries(Tables(spark, folder).article_files()))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and not any("content" in line for line in exchanges)


@pytest.mark.parametrize("job", [jobs.marker_counts, jobs.marker_frequencies, jobs.custom_marker_stage, jobs.corpus_summary,
                                 jobs.marker_share_by_month, jobs.approx_marker_rate_quantiles, jobs.author_marker_outliers])
def test_articles_are_counted_where_they_are_read(spark, folder, job):
    df = job(spark, folder)
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert moved and not any(re.search("content|text", columns) for columns in moved)
    assert optimized(df).count("split(lower(") <= physical(df).count("FileScan parquet")


def test_token_counts_pre_aggregate_before_each_shuffle(spark, folder):
    plan = physical(jobs.label_term_counts(spark, folder))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan


class Planned(Exception):
    """Carries the table that a job is about to write."""


def planned(df, *_):
    raise Planned(df)


def assert_token_rows_move_by_file_only(df):
    plan = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan)
    rows = [how for columns, how in moved if "path#" in columns and "token#" in columns]
    assert rows and all(re.match(r"hashpartitioning\(path#\d+, \d+\)", how) for how in rows)


@pytest.mark.parametrize("job", [
    jobs.label_token_concat,
    jobs.hashed_term_counts,
    jobs.label_token_positions,
    jobs.join_tokens,
    jobs.filter_short_tokens,
    jobs.scan_token_files,
    jobs.filter_frequent_terms,
    jobs.frequent_term_report,
    jobs.label_term_counts,
    jobs.approx_frequent_terms,
    jobs.approx_author_vocabulary_size,
    jobs.author_profiles,
    jobs.author_profiles_offset,
    jobs.label_token_bags,
    jobs.label_token_totals,
    jobs.marker_frequency_report,
    jobs.marker_term_frequency,
])
def test_token_rows_move_by_file_only(spark, folder, job):
    assert_token_rows_move_by_file_only(job(spark, folder))


def test_delta_ranking_moves_the_authors_token_rows_once(spark, folder):
    ranked = physical(jobs.delta_author_ranking(spark, folder))
    moved = re.findall(r"Exchange hashpartitioning\(path#\d+, \d+\), REPARTITION", ranked)
    assert len(moved) == 1  # the test files' rows: the authors' shares are stored by then


@pytest.mark.parametrize("job", [
    embeddings.word_vector_lookup,
    embeddings.word_vectors,
])
def test_neighbours_are_found_without_moving_token_rows_again(spark, folder, monkeypatch, job):
    monkeypatch.setattr(embeddings, "write_table", planned)
    with pytest.raises(Planned) as table:
        job(spark, folder)
    assert_token_rows_move_by_file_only(table.value.args[0])


def test_lines_decode_each_file_once(spark, folder):
    plan = optimized(jobs.scan_lines(spark, folder))
    assert plan.count("ufeff") == 1
    assert plan.count("\\r\\n|\\r|\\n, -1") == 1
