"""Reading article deliveries: current versions, checks, lines, documents, ETL outputs."""

import pytest

from inkprint.plans import etl
from inkprint.sources import articles as A

from .deliveries import SCHEMA, odd_deliveries


@pytest.fixture()
def deliveries(spark):
    return spark.createDataFrame(odd_deliveries(), SCHEMA)


def test_scan_lines(spark, deliveries):
    got = {(r["path"], r["line_no"]): (r["split"], r["label"], r["text"])
           for r in A.scan_lines(deliveries).collect()}
    assert got == {
        ("corpus/raw/train/1_bom", 1): ("train", 1, "Не так, і не для нас."),
        ("corpus/raw/train/1_crlf", 1): ("train", 1, "Перший рядок"),
        ("corpus/raw/train/1_crlf", 2): ("train", 1, "Другий"),
        ("corpus/raw/train/1_crlf", 3): ("train", 1, "Третій"),
        ("corpus/raw/train/2_two lines+x", 1): ("train", 2, "Це те, що на часі"),
        ("corpus/raw/train/2_two lines+x", 2): ("train", 2, ""),
        ("corpus/raw/train/2_two lines+x", 3): ("train", 2, "кінець"),
        ("corpus/raw/test/nolabel", 1): ("test", None, "Без мітки тут"),
        ("corpus/raw/train/7_edit", 1): ("train", 7, "нова версія не та"),
    }


def test_scan_documents_keeps_empty_files(spark, deliveries):
    docs = {r["path"]: r["text"] for r in A.scan_documents(deliveries).collect()}
    assert docs["corpus/raw/test/12_empty"] == ""
    assert docs["corpus/raw/train/1_crlf"] == "Перший рядок\nДругий\nТретій\n"
    assert "corpus/raw/train/8_broken" not in docs and "corpus/raw/test/3_bad" not in docs


def test_check_deliveries(spark, deliveries):
    report = {(r["path"], r["modified"].day): (r["status"], r["reason"], r["current"])
              for r in etl.check_deliveries(deliveries).collect()}
    assert report[("corpus/raw/test/5_lost", 2)] == ("rejected", "unreadable", True)
    assert report[("corpus/raw/test/4_cut", 2)] == ("rejected", "truncated", True)
    assert report[("corpus/raw/test/3_bad", 2)] == ("rejected", "invalid_utf8", True)
    assert report[("corpus/raw/test/12_empty", 2)] == ("rejected", "empty", True)
    assert report[("corpus/raw/test/nolabel", 2)] == ("rejected", "no_label", True)
    assert report[("corpus/raw/train/7_edit", 6)] == ("ok", None, True)
    assert report[("corpus/raw/train/7_edit", 2)] == ("ok", None, False)
    assert report[("corpus/raw/train/7_edit", 1)] == ("ok", None, False)
    assert etl.check_deliveries(deliveries).count() == len(odd_deliveries()) - 1


def test_token_files_round_trip(spark, deliveries, scratch):
    docs = A.scan_documents(deliveries).select(
        "path", "split", etl.T.word_tokens("text").alias("tokens"))
    out = f"{scratch}/round_trip"
    etl.write_documents(docs, "tokens", out)
    etl.write_documents(docs, "tokens", out)  # a rerun overwrites, never appends
    back = {}
    for r in etl.read_documents(spark, out).collect():
        back.setdefault(r["path"], []).append((r["line_no"], r["token"]))
    expected = {f"corpus/tokens/{r['split']}/{r['path'].rsplit('/', 1)[1]}": r["tokens"]
                for r in docs.collect() if r["tokens"]}
    assert {p: [t for _, t in sorted(v)] for p, v in back.items()} == expected


def test_missing_input_fails(spark, scratch):
    with pytest.raises(Exception):
        etl.corpus_tokenize_etl(spark, f"{scratch}/no_such_folder", out=f"{scratch}/never")


def test_token_table_layout_matches_per_document_files(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    files = sorted(map(tuple, etl.write_token_files(spark, folder).collect()))
    table = sorted(map(tuple, etl.write_token_files(spark, folder, layout="table").collect()))
    assert files == table and files
