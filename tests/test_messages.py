"""Message jobs checked by exact round trips over the landing tables (regular and odd)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from regflow.functions.text import url_decode_lenient
from regflow.operators import messages as msg
from regflow.plans.hub import reconcile
from regflow.sources.tables import Register, landing_channel


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_json_to_xml_round_trip(spark, request, which):
    base = request.getfixturevalue(which)
    env = msg.with_envelope(landing_channel(Register(spark, base).landing, "hub_send")).filter(F.col("_rtw").isNotNull())
    xml = env.select("doc_id", "_rtw", msg.json_to_xml("_rtw").alias("xml"))
    schema = ", ".join(f"{h} string" for h in msg.HEADER_NAMES) + ", PAYLOAD map<string,string>"
    back = xml.select("doc_id", "_rtw", F.from_xml("xml", schema, {"rowTag": "RTW", "ignoreSurroundingSpaces": "false"}).alias("x"))
    rows = back.collect()
    assert rows
    for r in rows:
        for h in msg.HEADER_NAMES:
            assert r.x[h] == r._rtw.get(h), (r.doc_id, h)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_form_body_decodes_to_fields(spark, request, which):
    base = request.getfixturevalue(which)
    env = msg.with_envelope(landing_channel(Register(spark, base).landing, "hub_send")).filter(F.col("_rtw").isNotNull())
    fields = msg.json_form_fields("_rtw")
    body = env.select("doc_id", fields.alias("f"), msg.form_body(fields).alias("b"))
    pairs = body.select("doc_id", "f", F.transform(F.split("b", "&"), lambda p: F.struct(F.split(p, "=")[0].alias("k"), url_decode_lenient(F.split(p, "=")[1]).alias("v"))).alias("p"))
    for r in pairs.collect():
        decoded = {e.k: e.v for e in r.p}
        assert decoded == {k: (v if v is not None else "") for k, v in r.f.items()}, r.doc_id
        assert list(decoded) == sorted(decoded)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_xml_to_json_keeps_texts(spark, request, which):
    base = request.getfixturevalue(which)
    x = msg.with_xml_envelope(landing_channel(Register(spark, base).landing, "hub_send")).filter("_xml_ok")
    out = x.select("doc_id", "_x", F.from_json(msg.xml_to_json(), "RTW struct<TOPIC string, TEMA string, REFID string, PAYLOAD map<string,string>>").alias("j"))
    rows = out.collect()
    assert rows
    for r in rows:
        assert (r.j.RTW.TOPIC, r.j.RTW.TEMA, r.j.RTW.REFID) == (r._x.TOPIC, r._x.TEMA, r._x.REFID)
        assert r.j.RTW.PAYLOAD == (r._x.PAYLOAD or {})


def test_every_xml_child_is_read(spark):
    """A made-up envelope with an unknown, a nested, an empty and a repeated child."""
    body = (
        '<?xml version="1.0"?>\n<RTW v="1"><TOPIC>old</TOPIC><SITE>a+b%26 &lt;i&gt;</SITE><TOPIC>status</TOPIC><EMPTY/>'
        "<PAYLOAD><z>01</z><a>x&amp;y</a></PAYLOAD></RTW>"
    )
    nested = "<RTW><NOTE>one <b>two</b></NOTE></RTW>"
    docs = spark.createDataFrame([(1, body), (2, nested), (3, "<RTW><NOTE></RTW>")], "doc_id long, body string")
    xml = msg.with_xml_envelope(docs).filter("_xml_ok")
    fields = {(r["doc_id"], r["name"]): r["value"] for r in msg.xml_envelope_fields(xml).collect()}
    assert fields == {
        (1, "TOPIC"): "status", (1, "SITE"): "a b& <i>", (1, "EMPTY"): "", (1, "PAYLOAD"): "01x&y", (2, "NOTE"): "one two",
    }
    texts = {r["doc_id"]: json.loads(r["j"]) for r in xml.select("doc_id", msg.xml_to_json().alias("j")).collect()}
    assert texts == {
        1: {"RTW": {"TOPIC": "status", "SITE": "a+b%26 <i>", "EMPTY": "", "PAYLOAD": {"z": "01", "a": "x&y"}}},
        2: {"RTW": {"NOTE": "one two", "PAYLOAD": {}}},
    }
    forms = {r["doc_id"]: r["f"] for r in xml.select("doc_id", msg.form_body(msg.xml_form_fields()).alias("f")).collect()}
    assert forms == {
        1: "EMPTY=&PAYLOAD=%7B%22z%22%3A%2201%22%2C%22a%22%3A%22x%26y%22%7D&SITE=a+b%26+%3Ci%3E&TOPIC=status",
        2: "NOTE=one+two",
    }


def test_messages_are_reconciled(spark):
    """Made-up posts and lines: delivered though written differently, lost, repeated, unposted."""
    def text(topic: str, gap: str = "") -> str:
        return f'{{"RTW":{gap}{{"TOPIC":{gap}"{topic}"}}}}'

    rows = [
        (1, "hub_send", 1, text("a")), (2, "hub_listen", 1, text("a", " ")), (3, "hub_send", None, text("b")),
        (4, "hub_send", None, "<RTW><TOPIC>b</TOPIC></RTW>"), (5, "hub_listen", None, text("b")), (6, "hub_send", 1, text("c")),
        (7, "hub_listen", 1, text("c")), (8, "hub_listen", 1, text("c")), (9, "hub_listen", 2, text("a")), (10, "hub_listen", 1, '{"RTW":'),
    ]
    landing = spark.createDataFrame(rows, "doc_id long, channel string, run_id long, body string").selectExpr("*", "0 AS thread_no", "timestamp_seconds(doc_id) AS landed_at")
    found = {r["doc_id"]: (r["posted"], r["received"], r["outcome"]) for r in reconcile(landing).collect()}
    assert found == {1: (1, 1, "delivered"), 3: (2, 1, "lost"), 6: (1, 2, "repeated"), 9: (0, 1, "unposted")}


def test_only_one_whole_json_value_is_read(spark):
    good = ['{"a": {"b" : [1, 2]}}', ' {"a":1} ', "12"]
    bad = ['{"a":1} x', '{"a":1}{"b":2}', "{'a':1}", '{"a":1},"w":{}', '{"a":1},{"b":1}', '{"a":1}] x', '{"a":1}} x', '{"a":1,}', "", None]
    texts = spark.createDataFrame([(t,) for t in good + bad], "text string")
    assert [r[0] for r in texts.select(msg.compact_json("text")).collect()] == ['{"a":{"b":[1,2]}}', '{"a":1}', "12", *[None] * len(bad)]


def test_the_last_of_repeated_members_counts(spark):
    payload = spark.createDataFrame([('{"a": 1, "b": 2, "a": 3}',)], "payload string")
    assert sorted((r.key, r.value) for r in msg.payload_key_values(payload).collect()) == [("a", "3"), ("b", "2")]
