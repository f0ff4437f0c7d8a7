"""Text functions: packed cells, mojibake repair, HTML escaping, form encoding."""

from __future__ import annotations

from pyspark.sql import functions as F

from regflow.functions.text import escape_html, form_encode, repair_mojibake, split_code_text, url_decode_lenient


def test_split_code_text(spark):
    df = spark.createDataFrame([("OK-@-@-I orden",), ("X",), (None,), ("A-@-@-b-@-@-c",), ("-@-@-",)], "c string")
    code, text = split_code_text("c")
    got = [tuple(r) for r in df.select(code, text).collect()]
    assert got == [("OK", "I orden"), ("X", ""), ("", ""), ("A", "b-@-@-c"), ("", "")]


def test_repair_mojibake_laws(spark):
    # Made-up mis-decoded text.
    df = spark.createDataFrame([("  StÃ¸v Ã¥r Ã&#134;re ",), ("Støv år",), ("\tplain\n",)], "v string")
    once = df.select(repair_mojibake("v").alias("r"))
    twice = once.select(repair_mojibake("r").alias("r"))
    assert [r.r for r in once.collect()] == ["Støv år Ære", "Støv år", "plain"]
    assert [r.r for r in twice.collect()] == [r.r for r in once.collect()]


def test_escape_html(spark):
    df = spark.createDataFrame([("<b> Ø & Ã¥ Ã&#152; \"q\"",)], "v string")
    assert df.select(escape_html("v")).first()[0] == "&lt;b&gt; &Oslash; & &aring; &Oslash; \"q\""


def test_form_encoding_round_trip(spark):
    df = spark.createDataFrame([("a b*~.-_æ/+",)], "v string")
    enc = df.select(form_encode("v").alias("e")).first().e
    assert enc == "a+b*%7E.-_%C3%A6%2F%2B"
    assert spark.createDataFrame([(enc,)], "e string").select(url_decode_lenient("e")).first()[0] == "a b*~.-_æ/+"
    assert spark.createDataFrame([("100%",)], "e string").select(url_decode_lenient(F.col("e"))).first()[0] == "100%"


def test_small_expressions(spark):
    import datetime as dt

    from regflow.functions.text import ensure_prefix, file_stamp, int_or_default, load_stamp, null_fallback, text_twin

    df = spark.createDataFrame([("INST_a", " 12", "combo"), ("b", "x", None), ("https://h", None, "combo")], "t string, n string, k string")
    got = df.select(
        ensure_prefix("t", "inst_").alias("p"),
        int_or_default("n", 0).alias("i"),
        null_fallback("k", "t").alias("f"),
        text_twin(F.col("t"), F.col("k").isNotNull()).alias("w"),
    ).collect()
    assert [tuple(r) for r in got] == [("INST_a", 12, "combo", "INST_a_tekst"), ("inst_b", 0, "b", None), ("inst_https://h", 0, "combo", "https://h_tekst")]
    at = dt.datetime(2023, 11, 23, 1, 0, 14)
    stamp = spark.range(1).select(load_stamp(at).alias("t")).select(file_stamp("t")).first()[0]
    assert stamp == "2023-11-23-01-00-14"
