"""Tokenizers, line splitting, path parsing and marker lists on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from inkprint.functions import text as T
from inkprint.sources.markers import marker_vocabulary, marker_words


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, tokens", [
    ("A*b+c-d/e", ["a", "b", "c", "d", "e"]),
    ("що: не; «це» так…", ["що:", "не;", "«це»", "так…"]),
    ("п'ять 2006—2012 5–7", ["п'ять", "2006", "2012", "5–7"]),
    ("a\tb\nc d", ["a\tb", "c", "d"]),
    ("...", []),
    ("", []),
    ("Не так, і не для нас.", ["не", "так", "і", "не", "для", "нас"]),
    ('x\\y"z_w$v№u(t)s!r?q', ["x", "y", "z", "w", "v", "u", "t", "s", "r", "q"]),
])
def test_regex_tokens(spark, text, tokens):
    assert one(spark, text, T.regex_tokens) == tokens


def test_regex_tokens_match_ml_tokenizer(spark):
    from pyspark.ml.feature import RegexTokenizer

    from inkprint.config import DELIMS
    texts = ["A*b+c-d/e", "що: не; «це» так…", "  Два  слова ", "a\tb\r\nc", "...", "ÀÉ Ї"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    ml = RegexTokenizer(inputCol="text", outputCol="ml", pattern=DELIMS, minTokenLength=1).transform(df)
    for row in ml.select("ml", T.regex_tokens("text").alias("sql")).collect():
        assert row["ml"] == row["sql"]


def test_word_tokens(spark):
    text = "Будь-яка п'ята, і 6,8—8,5% у 2014-й: №4-пр 21.05.2012 ... #тег кінець."
    assert one(spark, text, T.word_tokens) == [
        "будь-яка", "п'ята", "6,8—8,5%", "2014-й", "№4-пр", "21.05.2012", "...", "#тег", "кінець"]


def test_lemma_tokens_keep_case_and_punctuation(spark):
    assert one(spark, "Країни мали шанс .", T.lemma_tokens) == ["Країни", "мали", "шанс", "."]


@pytest.mark.parametrize("text, lines", [
    ("a\nb", ["a", "b"]),
    ("a\r\nb\rc", ["a", "b", "c"]),
    ("a\n", ["a"]),
    ("a\n\nb\n", ["a", "", "b"]),
    ("\n", [""]),
    ("", []),
    ("a\n\r", ["a", ""]),
])
def test_split_lines(spark, text, lines):
    assert one(spark, text, T.split_lines) == lines


@pytest.mark.parametrize("path, label, split", [
    ("corpus/raw/train/14_x", 14, "train"),
    ("corpus/raw/test/07_x y+z", 7, "test"),
    ("corpus/raw/train/x_1", None, "train"),
    ("corpus/raw/train/_x", None, "train"),
    ("corpus/raw/train/12", None, "train"),
    ("a/b/99999999999999999999_x", None, "b"),
    ("5_x", 5, None),
])
def test_label_and_split(spark, path, label, split):
    row = spark.createDataFrame([(path,)], "p string").select(
        T.label_from_name("p").alias("label"), T.folder_name("p").alias("split")).first()
    assert (row["label"], row["split"]) == (label, split)


def test_utf8_checks_and_bom(spark):
    rows = [(b"\xef\xbb\xbfabc",), (b"\xff\xfe",), (b"caf\xc3",), ("дім".encode(),)]
    out = spark.createDataFrame(rows, "c binary").select(
        T.is_utf8("c").alias("ok"), F.when(T.is_utf8("c"), T.decode_utf8("c")).alias("t")).collect()
    assert [(r["ok"], r["t"]) for r in out] == [(True, "abc"), (False, None), (False, None), (True, "дім")]


def test_marker_vocabulary_cleans_lists(spark):
    # made-up lists: repeats, a capital, a trailing space and an empty entry
    rows = [("custom", 1, "але"), ("custom", 2, "бо"), ("custom", 3, "Та"), ("custom", 4, "що"),
            ("custom", 5, "навіть "), ("custom", 6, "бо"), ("custom", 7, "та"), ("custom", 8, "  "),
            ("probe", 2, "що"), ("probe", 1, "бо")]
    lists = spark.createDataFrame(rows, "list_name string, position int, word string")
    got = {(r["list_name"], r["index"], r["word"]) for r in marker_vocabulary(lists).collect()}
    assert got == {("custom", 0, "але"), ("custom", 1, "бо"), ("custom", 2, "та"), ("custom", 3, "що"),
                   ("custom", 4, "навіть"), ("probe", 0, "бо"), ("probe", 1, "що")}
    assert marker_words(lists, "probe") == ["бо", "що"]
    with pytest.raises(ValueError):
        marker_words(lists, "missing")


def test_word_counts_plan_tokenizes_once(spark):
    words = ["від", "навіть", "про", "які", "до", "та", "як", "із", "що", "під", "на", "не", "для",
             "за", "тому", "це"]
    df = spark.createDataFrame([("Не так, і не для нас.",)], "text string")
    out = df.select(T.regex_tokens("text").alias("tokens")).select(T.word_counts("tokens", words).alias("c"))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    counts = dict(zip(words, out.first()["c"]))
    assert counts["не"] == 2 and counts["для"] == 1 and counts["що"] == 0
