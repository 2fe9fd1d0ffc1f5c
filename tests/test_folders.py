"""Reading folders of plain files, with awkward names and bytes made up for the test."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from inkprint.sources import files
from inkprint.sources import articles as A
from inkprint.sources.files import open_folder, read_files, write_files
from inkprint.sources.folders import read_article_folder, read_token_folder

FILES = {
    "corpus/raw/train/1_a b+c.txt": "Перше речення.\nДруге.".encode(),
    "corpus/raw/train/12_100%.txt": b"\xef\xbb\xbfx",
    "corpus/raw/test/3_назва.txt": b"",
    "corpus/raw/test/4_bad.txt": b"\xff\xfe\x00",
    "corpus/raw/test/_hidden": b"x",
}


def fill(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def test_article_files_keep_names_and_bytes(spark, tmp_path):
    fill(tmp_path / "in put", FILES)
    table = read_article_folder(spark, str(tmp_path / "in put"))
    assert table.columns == A.DELIVERY_COLUMNS
    assert {r.path: (bytes(r.content), r.length) for r in table.collect()} == {
        p: (c, len(c)) for p, c in FILES.items()}
    lines = {(r.path, r.line_no): (r.split, r.label, r.text) for r in A.scan_lines(table).collect()}
    assert lines["corpus/raw/train/1_a b+c.txt", 2] == ("train", 1, "Друге.")
    with pytest.raises(AnalysisException):
        read_article_folder(spark, str(tmp_path / "missing")).count()


def test_token_files_are_read_line_by_line(spark, tmp_path):
    fill(tmp_path, {"corpus/tokens/train/7_x y": "що\n\nНе\r\nтак \rкінець\n".encode(), "corpus/tokens/test/x": b"a",
                    "corpus/tokens/test/8_none": b""})
    rows = [tuple(r) for r in read_token_folder(spark, str(tmp_path)).orderBy("path", "line_no").collect()]
    name = "corpus/tokens/train/7_x y"
    assert rows == [("corpus/tokens/test/x", 1, "test", None, "a")] + [
        (name, i + 1, "train", 7, t) for i, t in enumerate(["що", "", "Не", "так ", "кінець"])]


def test_files_are_written_into_one_folder_and_replaced_together(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out put")
    table = spark.createDataFrame([*FILES.items(), ("x/none", None)], "path string, content binary").repartition(3)
    folder = write_files(table, out)
    written = {**FILES, "x/none": b""}
    assert {r.path: bytes(r.content) for r in read_files(spark, folder).collect()} == written
    assert {p.name for p in (tmp_path / "out put" / "files" / "corpus/raw/train").iterdir()} == {"1_a b+c.txt", "12_100%.txt"}
    monkeypatch.setattr("inkprint.sources.files.TASK_BYTES", 5000)
    assert read_files(spark, folder).count() == len(written)
    write_files(table.where("path LIKE '%bad%'"), out)
    assert [r.path for r in read_files(spark, folder).collect()] == ["corpus/raw/test/4_bad.txt"]
    write_files(table.where("false"), out)
    assert read_files(spark, folder).count() == 0 and [p.name for p in tmp_path.iterdir()] == ["out put"]


def test_folder_names_of_hadoop_are_understood(monkeypatch):
    asked = SimpleNamespace(from_uri=lambda uri: (uri, "texts"))  # the real one would look for the bucket
    monkeypatch.setattr(files, "fs", SimpleNamespace(FileSystem=asked, LocalFileSystem=files.fs.LocalFileSystem))
    assert open_folder("s3a://texts/a b/c+d") == ("s3://texts", "texts/a b/c+d")
    assert [open_folder(f)[1] for f in ("file:/a:b/c", "file:///a:b/c", "/a:b/c")] == ["/a:b/c"] * 3
