"""Jobs run again on changed input return and store only current results. The articles are
made up for the test."""

import csv
from pathlib import Path

import pytest

from inkprint.plans import classify, etl, jobs
from inkprint.session import work_dir

from .deliveries import SCHEMA, delivery

WORDS = ["не", "що", "та", "під"]


def write_tables(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/article_files.parquet")
    lists = [("frequency", i, w) for i, w in enumerate(WORDS)]
    spark.createDataFrame(lists, "list_name string, position int, word string").write.mode("overwrite").parquet(
        f"{folder}/marker_lists.parquet")


def articles(labels):
    return [delivery(f"corpus/raw/train/{n}_{i}", f"{WORDS[n % 4]} слово " * (3 + i) + "\n що не", 1, 1)
            for n in labels for i in range(4)]


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path / "корпус")


def test_classifier_is_fitted_to_current_articles(spark, folder):
    write_tables(spark, folder, articles([1, 2]))
    first = classify.fit_classifier(spark, folder).collect()
    write_tables(spark, folder, articles([1, 2, 3]))
    again = classify.fit_classifier(spark, folder).collect()
    assert (len(first), len(again)) == (2 * 5, 3 * 5)


def test_token_files_of_emptied_articles_go(spark, folder):
    rows = articles([1])
    write_tables(spark, folder, rows)
    for layout in ("per_document", "table"):
        assert etl.write_token_files(spark, folder, layout=layout).select("path").distinct().count() == 4
    write_tables(spark, folder, rows + [delivery(rows[0][0], "", 2, 2)])
    for layout in ("per_document", "table"):
        left = {r.path for r in etl.write_token_files(spark, folder, layout=layout).collect()}
        assert len(left) == 3 and rows[0][0].replace("/raw/", "/tokens/") not in left


def test_feature_report_file_keeps_edge_spaces(spark, folder, tmp_path):
    write_tables(spark, folder, [delivery("corpus/raw/train/1_a", " не так, і далі", 1, 1)])
    out = tmp_path / "report"
    rows = jobs.feature_report(spark, folder, out=str(out)).collect()
    written = [r for p in Path(out).glob("part-*") for r in csv.DictReader(p.open(encoding="utf-8"))]
    assert [r["head"] for r in written] == [r["head"] for r in rows] == [" не так, і"]


def test_folders_with_other_scripts_do_not_collide(spark):
    assert work_dir(spark, "models", "/дані/а") != work_dir(spark, "models", "/дані/б")
    assert work_dir(spark, "models", "a b") != work_dir(spark, "models", "a_b")
