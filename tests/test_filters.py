"""Filters and templates on small made-up frames, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from regflow.functions.template import AND, OR, TemplateError, template_steps
from regflow.operators.filters import Filter, filter_template, stringify


@pytest.mark.parametrize(
    "template,steps",
    [
        ("1 | (2 & 3)", [1, 2, 3, AND, OR]),
        ("2 & 1", [2, 1, AND]),
        ("1 & 2 | 3", [1, 2, AND, 3, OR]),
        ("1 | 2 & 3", [1, 2, 3, AND, OR]),
        ("1 & (2 | 3)", [1, 2, 3, OR, AND]),
        ("10 | 1", [10, 1, OR]),
        ("", []),
        ("  ", []),
    ],
)
def test_template_steps(template, steps):
    assert template_steps(template) == steps


@pytest.mark.parametrize("template", ["1 2", "1 & | 2", "(1 | 2", "1 | 2)", "1 | 2; drop", "& 1", "1 &", "()"])
def test_bad_templates(template):
    with pytest.raises(TemplateError):
        template_steps(template)


@pytest.fixture(scope="module")
def frame(spark):
    # Made-up buildings: padding, mixed case, wildcard and bracket characters, nulls.
    rows = [
        (1, "Store skole  ", "Skole", dt.datetime(1995, 1, 1), 10),
        (2, "LILLE SKOLE", "skole   ", dt.datetime(1999, 1, 1, 0, 0, 1), 20),
        (3, "100% [a-c] bygg\\A", "Barnehage", dt.datetime(1999, 1, 1), None),
        (4, None, None, None, 30),
        (5, "sk_le", "Kirke", dt.datetime(1753, 1, 1), 0),
    ]
    return spark.createDataFrame(rows, "id long, name string, kind string, cert timestamp_ntz, year int")


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_equal_ignores_case_and_trailing_spaces(frame):
    for v in ("skole", "SKOLE  ", "Skole"):
        assert ids(filter_template(frame, [Filter.of(1, "kind", "equal", [v])], "1")) == [1, 2]


def test_like_wildcards_and_literals(frame):
    assert ids(filter_template(frame, [Filter.of(1, "name", "like", ["sk_le"])], "1")) == [1, 2, 5]
    assert ids(filter_template(frame, [Filter.of(1, "name", "like", ["[a-c]"])], "1")) == [3]
    assert ids(filter_template(frame, [Filter.of(1, "name", "like", ["bygg\\a"])], "1")) == [3]
    assert ids(filter_template(frame, [Filter.of(1, "name", "like", ["skole "])], "1")) == []


def test_in_and_empty_in(frame):
    assert ids(filter_template(frame, [Filter.of(1, "kind", "in", ["kirke", "BARNEHAGE "])], "1")) == [3, 5]
    assert ids(filter_template(frame, [Filter.of(1, "kind", "in", [])], "1")) == []


def test_between_dates_mean_midnight(frame):
    f = Filter.of(1, "cert", "between", ["1995-01-01", "1999-01-01"])
    assert ids(filter_template(frame, [f], "1")) == [1, 3]


def test_template_binds_by_id_not_position(frame):
    a = [Filter.of(1, "name", "like", ["lille"]), Filter.of(2, "kind", "in", ["kirke"]), Filter.of(3, "year", "between", ["0", "5"])]
    b = list(reversed(a))
    assert ids(filter_template(frame, a, "1 | (2 & 3)")) == ids(filter_template(frame, b, "1 | (3 & 2)")) == [2, 5]


def test_empty_template_keeps_all_rows_and_rejects_filters(frame):
    assert ids(filter_template(frame, [], "")) == [1, 2, 3, 4, 5]
    with pytest.raises(TemplateError):
        filter_template(frame, [Filter.of(1, "kind", "equal", ["x"])], "")


def test_stringify(spark):
    df = spark.createDataFrame(
        [(9750.0, 1e7, 0.5, dt.datetime(2005, 9, 6), dt.datetime(2005, 9, 6, 1, 2, 3, 500000), " a\t", None)],
        "a double, b double, c double, t timestamp_ntz, u timestamp_ntz, s string, n string",
    )
    r = stringify(df).first()
    assert (r.a, r.b, r.c, r.t, r.u, r.s, r.n) == ("9750.0", "10000000.0", "0.5", "2005-09-06 00:00:00", "2005-09-06 01:02:03.5", "a", "")


@pytest.mark.parametrize("template", ["99999999999", "(" * 3000, "1\n", "1 2", "1 &", ")1(", "(1"])
def test_bad_templates_are_refused(template):
    with pytest.raises(TemplateError):
        template_steps(template)


def test_deep_nesting_is_read():
    assert template_steps("(" * 3000 + "1 | 2 & 3" + ")" * 3000) == [1, 2, 3, AND, OR]


def test_steps_grow_with_the_template_alone():
    assert len(template_steps(" & ".join(f"({i} | {i + 1})" for i in range(0, 80, 2)))) == 159
