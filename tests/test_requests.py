"""The request engine against a brute-force twin: every valid request re-run on its own with the
plain column-predicate filters, over the regular and the odd tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F
from regflow.operators import requests as rq
from regflow.operators.messages import with_envelope
from regflow.operators.pivot import IDENTITY_KEYS, discover_fields


_TABLES: dict = {}


def test_templates_hold_as_in_python(spark):
    templates = ["1", "1 & 2", "1 | 2 & 3", "(1 | 2) & 3", "1 & (2 | 3) & (1 | 3)", " & ".join(["(1 | 2)", "(2 | 3)"] * 12)]
    matched = [[i for i in (1, 2, 3) if bits >> i & 1] for bits in range(0, 16, 2)]
    cases = spark.createDataFrame([(t, m) for t in templates for m in matched], "template string, matched array<int>")
    held = cases.withColumn("steps", rq.read_template("template").steps).select("template", "matched", rq.template_holds(F.col("steps"), F.col("matched")).alias("holds"))
    for r in held.collect():
        python = re.sub(r"\d+", lambda i: str(int(i[0]) in r.matched), r.template).replace("&", "and").replace("|", "or")
        assert r.holds == eval(python), r


def test_like_patterns_meet_every_value_that_holds_them(spark):
    values = ["", "a", "ab", "abc", "xabcx", "ab\ncd", "\U0001f525 fire", "a_b", "aXb", "long " * 500 + "tail"]
    patterns = ["a", "ab", "abc", "b\nc", "\U0001f525 f", "a_b", "a%c", "tail", "%", "_", "none"]
    cells = spark.createDataFrame([("t", i, "f", v) for i, v in enumerate(values)], "result_table string, _row long, field string, s string")
    cells = cells.withColumns({"n": F.lit(None).cast("double"), "t": F.lit(None).cast("timestamp_ntz")})
    atoms = spark.createDataFrame([(i, "t", 1, "f", "like", [p], "string") for i, p in enumerate(patterns)], "doc_id long, dataset string, filter_id int, field string, type string, values array<string>, col_type string")
    found = {(r.doc_id, r._row) for r in rq.match_atoms(atoms, cells).collect()}
    wanted = {
        (i, j)
        for i, p in enumerate(patterns)
        for j, v in enumerate(values)
        if re.search("".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in p), v, re.DOTALL)
    }
    assert found == wanted


def _request(filters, template, **more) -> str:
    return json.dumps({"RTW": {"TOPIC": "queryrequest", "PAYLOAD": {"request_name": "buildings", "filters": filters, "template": template, **more}}})


def _cells(spark, values, column_type):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"_row long, f {column_type}").withColumn("result_table", F.lit("t"))
    return rq.flat_cells(rows, ["f"])


def _atoms(spark, kind, column_type, values):
    schema = "doc_id long, dataset string, filter_id int, field string, type string, values array<string>, col_type string"
    return spark.createDataFrame([(i, "t", 1, "f", kind, v, column_type) for i, v in enumerate(values)], schema)


def test_large_numbers_keep_all_their_digits(spark):
    numbers = [9007199254740992, 9007199254740993, 9007199254740994]
    cells = _cells(spark, numbers, "bigint")
    equal = rq.match_atoms(_atoms(spark, "equal", "bigint", [["9007199254740993"]]), cells)
    between = rq.match_atoms(_atoms(spark, "between", "bigint", [["9007199254740993", "9007199254740994"]]), cells)
    assert [r._row for r in equal.collect()] == [1]
    assert sorted(r._row for r in between.collect()) == [1, 2]


@pytest.mark.parametrize("column_type", ["int", "string", "timestamp_ntz"])
def test_ranges_meet_few_values_beside_their_own(spark, column_type):
    values = range(1000, 3000)
    texts = {"int": values, "string": [f"{chr(97 + v % 26)}{chr(97 + v // 26 % 26)}{v}" for v in values], "timestamp_ntz": [dt.datetime(2000, 1, 1) + dt.timedelta(days=v) for v in values]}[column_type]
    cells = _cells(spark, list(texts), column_type)
    ordered = sorted(texts)
    asked = [[str(ordered[i]), str(ordered[i + 40])] for i in (0, 700, 1900)]
    ranges = _atoms(spark, "between", "timestamp" if column_type == "timestamp_ntz" else column_type, asked)
    ranges = ranges.select("doc_id", "dataset", "filter_id", F.col("field").alias("_af"), "col_type", F.col("values")[0].alias("_lo"), F.col("values")[1].alias("_hi"))
    cells = cells.withColumn("row", F.col("_row"))
    assert rq.values_in_ranges(ranges, cells, False).count() == 3 * 41
    assert rq.range_candidates(ranges, cells, False).count() <= 3 * (41 + 3 * len(values) / rq.BUCKETS)


def test_patterns_meet_values_on_their_rarest_piece(spark):
    texts = spark.createDataFrame([("t", i, "f", f"common {i}", i) for i in range(500)], "result_table string, _row long, field string, s string, _id long")
    pieces = spark.createDataFrame([(1, "t", 1, "f", "common 499", 3, "%common 499%", p) for p in ("com", "mon", "499")], "doc_id long, dataset string, filter_id int, _af string, _literal string, _g int, _pattern string, _piece string")
    met = rq._values_with_pieces(texts, pieces)
    assert [r._piece for r in rq.rarest_pieces(pieces, met, False).collect()] == ["499"]
