"""ETL jobs on a made-up tables folder: quarantine, per-document outputs, reruns."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from inkprint.plans import etl

from .deliveries import odd_deliveries


@pytest.fixture(scope="module")
def tables(scratch):
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    cols = list(zip(*odd_deliveries()))
    pq.write_table(pa.table({
        "path": pa.array(cols[0], pa.string()),
        "content": pa.array([None if c is None else bytes(c) for c in cols[1]], pa.binary()),
        "length": pa.array(cols[2], pa.int64()),
        "modified": pa.array(cols[3], pa.timestamp("us", tz="UTC")),
        "ingested": pa.array(cols[4], pa.timestamp("us", tz="UTC")),
    }), f"{folder}/article_files.parquet")
    # a tiny made-up lexicon
    pq.write_table(pa.table({"form": ["нова", "версія", "версія"], "lemma": ["новий", "версія", "версій"],
                             "priority": pa.array([0, 0, 1], pa.int32()), "tag": ["adj", "noun", "noun"]}),
                   f"{folder}/lexicon.parquet")
    return folder


def test_tokenize_etl_quarantines_and_writes_files(spark, tables, scratch):
    out = f"{scratch}/tok"
    first = sorted(map(tuple, etl.corpus_tokenize_etl(spark, tables, out).collect()), key=repr)
    status = {r[0]: (r[3], r[4]) for r in first}
    assert status["corpus/raw/test/5_lost"] == ("rejected", "unreadable")
    assert status["corpus/raw/test/4_cut"] == ("rejected", "truncated")
    assert status["corpus/raw/test/3_bad"] == ("rejected", "invalid_utf8")
    assert status["corpus/raw/train/8_broken"] == ("rejected", "invalid_utf8")
    assert status["corpus/raw/test/12_empty"] == ("ok", None)
    quarantined = {r["path"]: r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantined == {p: reason for p, (s, reason) in status.items() if s == "rejected"}
    files = etl.read_documents(spark, f"{out}/files").collect()
    written = {r["path"].rsplit("/", 1)[1] for r in files}
    assert written == {p.rsplit("/", 1)[1] for p, r in ((r[0], r) for r in first) if r[5]}
    again = sorted(map(tuple, etl.corpus_tokenize_etl(spark, tables, out).collect()), key=repr)
    assert again == first
    assert sorted(map(tuple, etl.read_documents(spark, f"{out}/files").collect())) == sorted(map(tuple, files))


def test_lemmatize_etl(spark, tables, scratch):
    rows = {r["path"]: r for r in etl.corpus_lemmatize_etl(spark, tables, f"{scratch}/lem").collect()}
    assert rows["corpus/raw/train/7_edit"]["lemmas"] == ["новий", "версія", "не", "та"]
    assert rows["corpus/raw/test/12_empty"]["lemmas"] == []
    assert rows["corpus/raw/test/3_bad"]["lemmas"] is None


def test_validate_writes_quarantine_and_accepted(spark, tables, scratch):
    out = f"{scratch}/val"
    report = etl.validate_article_files(spark, tables, out).collect()
    rejected = {(r["path"], r["reason"]) for r in report if r["status"] == "rejected"}
    assert {(r["path"], r["reason"]) for r in spark.read.parquet(f"{out}/quarantine").collect()} == rejected
    accepted = spark.read.parquet(f"{out}/accepted").select("path", "modified", "ingested").distinct().collect()
    assert sorted(map(tuple, accepted)) == sorted((r["path"], r["modified"], r["ingested"]) for r in report if r["status"] == "ok")
