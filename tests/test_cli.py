"""The command-line runner lists the jobs and runs one into a Parquet folder."""

from inkprint.__main__ import main


def test_runs_a_job(spark, tables_root, scratch):
    out = f"{scratch}/cli_out"
    assert main(["marker_term_frequency", f"{tables_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).columns == ["label", "marker", "n", "total", "freq"]


def test_rejects_unknown_job():
    assert main(["no_such_job", "a", "b"]) == 2
