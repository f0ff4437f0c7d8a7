"""Request filters: numbered predicates joined by a template such as ``1 | (2 & 3)``.

A filter names a column, a type and its values:

* ``equal`` / ``=``: equals the first value;
* ``in``: equals any value (an empty list matches nothing);
* ``like``: contains the value; ``%`` and ``_`` are wildcards, every other character is literal;
* ``between``: inclusive range, bounds converted to the column type (a date means midnight).

Text comparisons ignore case and trailing spaces, and a null cell fails its filter. The template
joins filters by id: ``&`` is AND, ``|`` is OR, ``&`` binds tighter, parentheses group; there is
no NOT. The filters become Column expressions, so Catalyst pushes what it can to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regflow.functions.template import AND, TemplateError, template_ids, template_steps
from regflow.functions.text import export_text, text_key, trim_control

FILTER_TYPES = ("equal", "=", "like", "in", "between")
EQUALITY_TYPES = ("equal", "=", "in")

@dataclass(frozen=True)
class Filter:
    """One numbered filter of a request."""

    id: int
    field: str
    type: str
    values: tuple[str, ...] = field(default_factory=tuple)

    @classmethod
    def of(cls, id: int, field: str, type: str, values: Iterable) -> Filter:
        return cls(int(id), field, type, tuple("" if v is None else str(v) for v in values))


def _typed_literal(value: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit(value)
    return F.lit(value).cast(dtype)


def filter_equal(df: DataFrame, column: str, value: str) -> Column:
    """``column`` equals ``value`` (text: case and trailing spaces ignored)."""
    return filter_in(df, column, [value])


def filter_in(df: DataFrame, column: str, values: Sequence[str]) -> Column:
    """``column`` equals one of ``values``; an empty list matches nothing."""
    if not values:
        return F.lit(False)
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return text_key(df[column]).isin([text_key(F.lit(v)) for v in values])
    return df[column].isin([_typed_literal(v, dtype) for v in values])


def filter_like(df: DataFrame, column: str, value: str) -> Column:
    """``column`` contains ``value``, case ignored; ``%`` and ``_`` are wildcards."""
    as_text = F.rtrim(df[column].cast("string"))
    return as_text.ilike("%" + value.replace("\\", "\\\\") + "%")


def filter_between(df: DataFrame, column: str, low: str, high: str) -> Column:
    """Inclusive range with bounds converted to the column type."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return text_key(df[column]).between(text_key(F.lit(low)), text_key(F.lit(high)))
    return df[column].between(_typed_literal(low, dtype), _typed_literal(high, dtype))


def filter_predicate(df: DataFrame, f: Filter) -> Column:
    """The predicate of one filter; a null cell fails (the predicate is null, never true)."""
    if f.field not in df.columns:
        raise ValueError(f"filter {f.id}: unknown field {f.field!r}")
    if f.type in ("equal", "="):
        if not f.values:
            raise ValueError(f"filter {f.id}: {f.type} needs a value")
        pred = filter_equal(df, f.field, f.values[0])
    elif f.type == "in":
        pred = filter_in(df, f.field, list(f.values))
    elif f.type == "like":
        if not f.values:
            raise ValueError(f"filter {f.id}: like needs a value")
        pred = filter_like(df, f.field, f.values[0])
    elif f.type == "between":
        if len(f.values) != 2:
            raise ValueError(f"filter {f.id}: between needs exactly two values")
        pred = filter_between(df, f.field, f.values[0], f.values[1])
    else:
        raise ValueError(f"filter {f.id}: unknown type {f.type!r}")
    # Null on a null cell, which drops the row like false: templates have no NOT, so a null
    # can never turn into a match. Leaving the predicate bare lets Parquet take typed ranges
    # and lists as pushed filters.
    return pred


def template_predicate(df: DataFrame, filters: Sequence[Filter], template: str | None) -> Column:
    """One boolean Column for ``template`` over ``filters`` (bound by id, never by position)."""
    steps = template_steps(template)
    if not steps:
        if filters:
            raise TemplateError("filters given but the template is empty")
        return F.lit(True)
    by_id: dict[int, Filter] = {}
    for f in filters:
        if f.id in by_id:
            raise ValueError(f"filter id {f.id} repeats")
        by_id[f.id] = f
    missing = sorted(template_ids(template) - set(by_id))
    if missing:
        raise TemplateError(f"template names ids without a filter: {missing}")
    preds: list[Column] = []
    for step in steps:
        if step >= 0:
            preds.append(filter_predicate(df, by_id[step]))
        else:
            right, left = preds.pop(), preds.pop()
            preds.append(left & right if step == AND else left | right)
    return preds.pop()


def filter_template(df: DataFrame, filters: Sequence[Filter], template: str | None) -> DataFrame:
    """Rows of ``df`` that satisfy ``template`` over ``filters``."""
    return df.filter(template_predicate(df, filters, template))


def filter_tenant(df: DataFrame, tenant: int, column: str = "tenant_id") -> DataFrame:
    """Rows of one tenant."""
    return df.filter(F.col(column) == F.lit(tenant))


def filter_month(df: DataFrame, date_col: str, year: int, month: int) -> DataFrame:
    """Rows whose date lies in one calendar month, as a half-open range that pushes down."""
    start = f"{year:04d}-{month:02d}-01"
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    end = f"{ny:04d}-{nm:02d}-01"
    c = F.col(date_col)
    return df.filter((c >= F.lit(start).cast("date")) & (c < F.lit(end).cast("date")))


def value_as_text(c: Column, dtype: T.DataType) -> Column:
    """A value as exported text: plain decimal numbers (doubles keep one fraction digit),
    timestamps as ``yyyy-MM-dd HH:mm:ss`` with a fraction only when non-zero."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        d = c.cast("double")
        integral = (d == F.floor(d)) & (F.abs(d) < F.lit(1e15))
        plain = F.regexp_replace(
            F.regexp_replace(d.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
        )
        return (
            F.when(d.isNull(), F.lit(None).cast("string"))
            .when(F.abs(d) >= F.lit(1e18), F.format_string("%.1f", d))
            .when(integral, F.concat(d.cast("bigint").cast("string"), F.lit(".0")))
            .when((F.abs(d) >= F.lit(1e-3)) & (F.abs(d) < F.lit(1e7)), d.cast("string"))
            .otherwise(plain)
        )
    if isinstance(dtype, (T.DecimalType,)):
        return c.cast("string")
    return c.cast("string")


def stringify(df: DataFrame) -> DataFrame:
    """Every column as trimmed text (characters up to U+0020 removed at both ends), null as
    the empty string; column names stay. One ``select``, no shuffle."""
    return df.select(
        [export_text(value_as_text(df[f.name], f.dataType)).alias(f.name) for f in df.schema.fields]
    )


__all__ = [
    "EQUALITY_TYPES",
    "FILTER_TYPES",
    "Filter",
    "TemplateError",
    "filter_between",
    "filter_equal",
    "filter_in",
    "filter_like",
    "filter_month",
    "filter_predicate",
    "filter_template",
    "filter_tenant",
    "stringify",
    "template_ids",
    "template_predicate",
    "template_steps",
    "trim_control",
    "value_as_text",
]
