"""Column functions: id codes, rating coercion and text steps on small built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelkit.functions import  text


def test_binary_label_is_exact(spark):
    df = spark.createDataFrame([("spam",), ("Spam",), ("SPAM",), (" spam",), ("spam ",), ("",), ("ham",)], "l string")
    assert [r[0] for r in df.select(text.binary_label("l")).collect()] == [1, 0, 0, 0, 0, 0, 0]


def test_clean_content_removes_quotes_and_unicode_blanks(spark):
    df = spark.createDataFrame([('" The films and the class "',), ('　\t"a ""b"" c" \r',), (None,)], "c string")
    assert [r[0] for r in df.select(text.clean_content("c")).collect()] == ["The films and the class", "a b c", ""]


def test_tokenize_keeps_case_order_and_unicode(spark):
    df = spark.createDataFrame([("it's cafés, BUS a_b 42 森時星 x-y",), ("",)], "c string")
    got = [r[0] for r in df.select(text.tokenize("c")).collect()]
    assert got == [["it", "s", "cafés", "BUS", "a_b", "42", "森時星", "x", "y"], []]


def test_remove_stop_words_is_case_sensitive_and_keeps_repeats(spark):
    df = spark.createDataFrame([(["The", "the", "cat", "the", "cat"],)], "t array<string>")
    got = df.select(text.remove_stop_words("t", ["the", "and"])).first()[0]
    assert got == ["The", "cat", "cat"]


def test_split_suffix(spark):
    df = spark.createDataFrame([("cats",), ("s",), ("bus",), ("BUS",), ("straß",), ("",)], "t string")
    got = [tuple(r[0]) for r in df.select(text.split_suffix("t")).collect()]
    assert got == [(True, "cat"), (True, ""), (True, "bu"), (False, None), (False, None), (False, None)]


def test_strip_suffixes_collapses_white_space(spark):
    df = spark.createDataFrame([("cats s dogs",), ("  class   cats. ",), ("",)], "c string")
    assert [r[0] for r in df.select(text.strip_suffixes("c")).collect()] == ["cat  dog", "clas cats.", ""]


def test_preprocess_order_of_steps(spark):
    rows = [
        ("The films and the class",),
        ("it's cafés, BUS a_b 42",),
        ("its cats cats",),
        ("",),
        ("last rows",),
    ]
    stop = ["the", "and", "is", "it", "s"]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(text.preprocess("c", stop)).collect()]
    assert got == ["The film clas", "café BUS a_b 42", "it cat cat", "", "last row"]


def test_labelled_corpus_drops_stop_words_of_every_language(spark):
    from reelkit.operators import corpus

    # Invented mail lines; line 2 of a.tsv appears twice, as a copied row.
    lines = spark.createDataFrame(
        [
            ("a.tsv", 1, "id\tlabel\tcontent"),
            ("a.tsv", 2, '1\tspam\tThe cats and the dogs "run"'),
            ("a.tsv", 2, '1\tspam\tThe cats and the dogs "run"'),
            ("a.tsv", 3, "2\tham\tthe the the"),
            ("b.tsv", 2, "3\tham\t"),
        ],
        "file string, line_no int, line string",
    )
    stop = spark.createDataFrame([("en", "the"), ("en", "and"), ("de", "und")], "lang string, word string")
    from reelkit.sources.mail import parse_lines

    parsed = parse_lines(lines)
    inline = sorted(tuple(r) for r in corpus.labelled_corpus(parsed, stop).collect())
    assert [r[-1] for r in inline] == ["The cat dog run", "The cat dog run", "", ""]
