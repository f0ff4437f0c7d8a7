"""Declarative JSON requests as data: parse, validate and answer a whole table of them.

A request names a dataset, gives numbered filters and a template joining them, and may name pivot
fields. Requests arrive as files (or hub lines), so there can be as many of them as there are
rows of any other table. They are therefore never looped over on the driver: every step below is
a DataFrame transformation over the request table.

How a table of requests is answered without pairing every request with every row:

1. Each used filter becomes an *atom* ``(doc_id, filter_id, field, type, values)``.
2. Each dataset row is unpivoted into *cells* ``(row, field, value)`` for the fields atoms use
   (:func:`fields_in_use`), so other columns aren't read.
3. Atoms meet cells through equi-joins on a key both sides can compute:
   * ``equal`` / ``=`` / ``in``: the normalised value itself;
   * ``like``: of the pieces (up to three characters) of the pattern's longest literal part, the one
     that the fewest values hold; the full pattern is then checked on the candidates;
   * ``between``: buckets cut at quantiles of the field's values; an atom is expanded to the buckets its
     range covers, and the exact range is then checked on the candidates.
   A pattern made only of wildcards joins on the field alone; it matches nearly every row, so
   that work is the size of its answer.
4. The filters that a row matched are gathered per request, and the request's template is worked
   out over them. Templates have no NOT, so a row without any match can't answer a request.
5. Requests with no filters and an empty template take every row of their dataset (a join on
   the dataset name, the size of the answer).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regflow.functions.text import export_text, like_contains_pattern, text_key
import regflow.functions.template as template_module
from regflow.operators.filters import FILTER_TYPES, value_as_text
from regflow.operators.messages import payload_object_text
from regflow.session import cut_lineage

REQUEST_SCHEMA = (
    "request_name string, topic string, "
    "filters array<struct<id:string, field:string, type:string, values:array<string>>>, "
    "template string, pivotfields array<string>"
)

DATASETS = ("buildings", "properties", "people", "installations", "building_attributes")

# Salt buckets for requests that take every row of a dataset (see answer_rows).
TAKE_ALL_SALTS = 64

# Ranges that the values of a field are dealt to for ``between``.
BUCKETS = 64


# ---- reading requests ----------------------------------------------------------------------


def with_request(envelopes: DataFrame) -> DataFrame:
    """Add the request parts of an unwrapped envelope (``payload`` column).

    ``parse_ok`` is true when the envelope is JSON with RTW and its PAYLOAD is an object or a
    string holding one. The dataset is ``request_name``, else ``topic``.
    """
    payload_is_object = payload_object_text("payload").isNotNull()
    ok = F.col("_rtw").isNotNull() & F.coalesce(payload_is_object, F.lit(False))
    req = F.when(ok, F.from_json(F.col("payload"), REQUEST_SCHEMA))
    out = envelopes.withColumn("parse_ok", ok).withColumn("_req", req)
    return out.select(
        "*",
        F.coalesce(F.col("_req.request_name"), F.col("_req.topic")).alias("dataset"),
        F.col("_req.template").alias("template"),
        F.when(F.col("parse_ok"), F.coalesce(F.size(F.col("_req.filters")), F.lit(0))).alias("_nf"),
        F.col("_req.filters").alias("filters"),
        F.col("_req.pivotfields").alias("pivotfields"),
    ).withColumn("n_filters", F.when(F.col("_nf") < 0, F.lit(0)).otherwise(F.col("_nf")).cast("int")).drop("_nf")


def explode_filters(requests: DataFrame) -> DataFrame:
    """One row per filter of each request, in list order (``filter_pos`` from 0); a request
    without filters gives one row whose filter columns are null."""
    exploded = requests.select("*", F.posexplode_outer("filters").alias("filter_pos", "_f"))
    return exploded.select(
        "*",
        F.col("_f.id").try_cast("int").alias("filter_id"),
        F.col("_f.field").alias("field"),
        F.col("_f.type").alias("type"),
        F.col("_f.values").alias("values"),
    ).drop("_f")


# ---- templates -----------------------------------------------------------------------------

_STEPS_TYPE = T.StructType(
    [
        T.StructField("steps", T.ArrayType(T.IntegerType())),
        T.StructField("error", T.StringType()),
    ]
)


# Python workers may not have this package installed; the template reader is plain Python, so it
# travels with the UDF by value.
cloudpickle.register_pickle_by_value(template_module)
read_template = F.pandas_udf(template_module.steps_frame, _STEPS_TYPE)
read_template.__doc__ = "Template text to (steps in postfix order, error); Arrow-batched."


def filter_ids(steps: Column) -> Column:
    """The distinct filter ids among a template's steps; none for null."""
    return F.array_distinct(F.filter(F.coalesce(steps, F.array().cast("array<int>")), lambda step: step >= 0))


def template_holds(steps: Column, matched: Column) -> Column:
    """Whether a template that isn't empty is true when exactly the filters ``matched`` are."""

    def step_over(stack: Column, step: Column) -> Column:
        left, right = F.element_at(stack, -2), F.element_at(stack, -1)
        joined = F.when(step == template_module.AND, left & right).otherwise(left | right)
        return F.when(step >= 0, F.concat(stack, F.array(F.array_contains(matched, step)))).otherwise(
            F.concat(F.slice(stack, 1, F.size(stack) - 2), F.array(joined))
        )

    return F.element_at(F.aggregate(steps, F.array().cast("array<boolean>"), step_over), 1)


# ---- dataset field catalogue ---------------------------------------------------------------


INTEGERS = ("int", "bigint")


def type_class(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return "int"
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "number"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "timestamp"
    return "string"


def fields_of(spark: SparkSession, dataset: str, schema: T.StructType) -> DataFrame:
    """The filterable fields of a dataset with fixed columns, from its schema (no data read)."""
    rows = [(dataset, f.name, type_class(f.dataType)) for f in schema.fields]
    return spark.createDataFrame(rows, "dataset string, field string, col_type string")


def converts(value: Column, col_type: Column) -> Column:
    """Whether a filter value converts to a column type class."""
    return (
        F.when(col_type == "int", value.try_cast("int").isNotNull())
        .when(col_type == "bigint", value.try_cast("bigint").isNotNull())
        .when(col_type == "number", value.try_cast("double").isNotNull())
        .when(col_type == "timestamp", value.try_cast("timestamp_ntz").isNotNull())
        .otherwise(F.lit(True))
    )


# ---- validation ----------------------------------------------------------------------------


def validate(requests: DataFrame, fields: DataFrame) -> DataFrame:
    """Each request with ``valid``, ``reason`` and the ``steps`` of its template.

    ``requests`` comes from :func:`with_request`; ``fields`` lists (dataset, field, col_type).
    The per-filter checks join the small field catalogue; the per-request verdict is an
    aggregation over that request's own filters, so no group is larger than one request.
    """
    req = requests.withColumn("_t", read_template(F.coalesce(F.col("template"), F.lit(""))))
    req = req.withColumn("_used", filter_ids(F.col("_t.steps")))
    flt = explode_filters(req)
    cat = fields.select(F.col("dataset").alias("_cd"), F.col("field").alias("_cf"), "col_type")
    flt = flt.join(cat, (flt["dataset"] == cat["_cd"]) & (flt["field"] == cat["_cf"]), "left")
    n_values = F.coalesce(F.size("values"), F.lit(0))
    n_values = F.when(n_values < 0, F.lit(0)).otherwise(n_values)
    bad_value = F.exists(
        F.coalesce(F.col("values"), F.array().cast("array<string>")),
        lambda v: ~converts(v, F.col("col_type")),
    )
    filter_error = (
        F.when(F.col("col_type").isNull(), F.concat(F.lit("unknown field "), F.coalesce(F.col("field"), F.lit("null"))))
        .when(~F.coalesce(F.col("type").isin(list(FILTER_TYPES)), F.lit(False)), F.concat(F.lit("unknown filter type "), F.coalesce(F.col("type"), F.lit("null"))))
        .when((F.col("type") == "between") & (n_values != 2), F.lit("between needs exactly two values"))
        .when(F.col("type").isin("equal", "=", "like") & (n_values == 0), F.lit("filter has no value"))
        .when((F.col("type") != "like") & bad_value, F.lit("a value does not convert to the column type"))
    )
    in_use = F.array_contains(F.col("_used"), F.col("filter_id"))
    per_filter = flt.select(
        "doc_id",
        "filter_pos",
        "filter_id",
        F.when(in_use, filter_error).alias("_ferr"),
    )
    per_request = per_filter.groupBy("doc_id").agg(
        F.count("filter_id").alias("_n_ids"),
        F.count_distinct("filter_id").alias("_n_distinct"),
        F.collect_set("filter_id").alias("_ids"),
        F.min(F.when(F.col("_ferr").isNotNull(), F.struct("filter_pos", "_ferr"))).alias("_first_err"),
    )
    out = req.join(per_request, "doc_id", "left")
    missing = F.array_except(F.col("_used"), F.coalesce(F.col("_ids"), F.array().cast("array<int>")))
    has_filters = F.col("n_filters") > 0
    reason = (
        F.when(~F.col("parse_ok"), F.lit("not a JSON envelope with a request payload"))
        .when(~F.coalesce(F.col("dataset").isin(list(DATASETS)), F.lit(False)), F.concat(F.lit("unknown dataset "), F.coalesce(F.col("dataset"), F.lit("null"))))
        .when(F.col("_t.error").isNotNull(), F.concat(F.lit("bad template: "), F.col("_t.error")))
        .when(has_filters & (F.size("_t.steps") == 0), F.lit("filters given but the template is empty"))
        .when(F.col("_n_ids") != F.col("_n_distinct"), F.lit("a filter id repeats"))
        .when(F.size(missing) > 0, F.concat(F.lit("template names ids without a filter: "), F.array_join(missing.cast("array<string>"), ",")))
        .when(F.col("_first_err").isNotNull(), F.concat(F.lit("filter "), F.col("_first_err.filter_pos").cast("string"), F.lit(": "), F.col("_first_err._ferr")))
    )
    return out.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).withColumn("steps", F.col("_t.steps")).drop(
        "_t", "_used", "_n_ids", "_n_distinct", "_ids", "_first_err"
    )


# ---- answering -----------------------------------------------------------------------------


@dataclass(frozen=True)
class Dataset:
    """A dataset requests can name.

    ``rows`` holds the row key columns ``result_table`` and ``_row`` plus the data columns;
    ``cells`` unpivots it into (result_table, _row, field, s, n, t): the text key ``s``
    (lower-case, right-trimmed text), and for numeric and timestamp columns their value.
    """

    name: str
    rows: DataFrame
    cells: DataFrame


def flat_cells(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot a dataset with fixed columns into cells (one per row and column)."""
    schema = {f.name: f.dataType for f in rows.schema.fields}
    entries = []
    for c in columns:
        cls = type_class(schema[c])
        n = rows[c].cast("double") if cls in (*INTEGERS, "number") else F.lit(None).cast("double")
        t = rows[c].cast("timestamp_ntz") if cls == "timestamp" else F.lit(None).cast("timestamp_ntz")
        entries.append(F.struct(F.lit(c).alias("field"), text_key(rows[c].cast("string")).alias("s"), n.alias("n"), t.alias("t")))
    return rows.select("result_table", "_row", F.explode(F.array(*entries)).alias("_c")).select(
        "result_table", "_row", "_c.field", "_c.s", "_c.n", "_c.t"
    )


def map_cells(rows: DataFrame, fields_map: Column) -> DataFrame:
    """Unpivot rows whose columns are held in a map<string,string> into text cells."""
    return rows.select("result_table", "_row", F.explode(fields_map).alias("field", "_v")).select(
        "result_table",
        "_row",
        "field",
        text_key("_v").alias("s"),
        F.lit(None).cast("double").alias("n"),
        F.lit(None).cast("timestamp_ntz").alias("t"),
    )


def order_number(n: Column, t: Column, s: Column) -> Column:
    """A number that never falls as a value rises: of a number itself, of a time its seconds, of text the
    codes of its first two characters."""
    seconds = F.unix_seconds(t.cast("timestamp")).cast("double")
    text = F.when(F.length(s) == 0, F.lit(0)).otherwise(F.ascii(s).cast("bigint") * 2**21 + F.when(F.length(s) > 1, F.ascii(F.substring(s, 2, 1))).otherwise(0))
    return F.coalesce(n, seconds, text.cast("double"))


def bucket_cuts(cells: DataFrame, fields: DataFrame) -> DataFrame:
    """For each of ``fields`` (``_uf``) in each table: about ``BUCKETS`` numbers that part its distinct values
    evenly (see :func:`order_number`)."""
    shares = [i / BUCKETS for i in range(1, BUCKETS)]
    wanted = cells.join(fields, cells["field"] == fields["_uf"], "left_semi")
    return wanted.groupBy("result_table", "field").agg(F.array_distinct(F.percentile_approx(order_number(F.col("n"), F.col("t"), F.col("s")), shares, 10_000)).alias("_cuts"))


def bucket_of(number: Column, cuts: Column) -> Column:
    """How many cuts a number lies beyond."""
    return F.size(F.filter(cuts, lambda c: c < number))


def fields_in_use(valid: DataFrame, fields: DataFrame) -> dict[str, set[str]]:
    """The columns of each dataset that the filters of ``valid`` requests name, at most all there are."""
    used: dict[str, set[str]] = {}
    for row in atoms_of(valid, fields).select("dataset", "field").distinct().collect():
        used.setdefault(row["dataset"], set()).add(row["field"])
    return used


def atoms_of(valid: DataFrame, fields: DataFrame) -> DataFrame:
    """Used filters of valid requests with the type class of their column."""
    flt = explode_filters(valid.withColumn("_used", filter_ids(F.col("steps")))).filter(F.array_contains(F.col("_used"), F.col("filter_id")))
    cat = fields.select(F.col("dataset").alias("_cd"), F.col("field").alias("_cf"), "col_type")
    flt = flt.join(cat, (flt["dataset"] == cat["_cd"]) & (flt["field"] == cat["_cf"]), "inner")
    return flt.select("doc_id", "dataset", "filter_id", "field", "type", F.coalesce("values", F.array().cast("array<string>")).alias("values"), "col_type")


def _value_key(v: Column, col_type: Column) -> Column:
    """The equality key of a filter value in the column's type (matching the cell side)."""
    return (
        F.when(col_type.isin(*INTEGERS), v.try_cast("bigint").cast("string"))
        .when(col_type == "number", v.try_cast("double").cast("string"))
        .when(col_type == "timestamp", v.try_cast("timestamp_ntz").cast("string"))
        .otherwise(text_key(v))
    )


def _cell_key(c: DataFrame) -> Column:
    # Integers keep all of their digits; a double is never written without a point, or letters.
    number = F.when(c["n"].isNotNull() & c["s"].rlike("^-?[0-9]+$"), c["s"]).otherwise(c["n"].cast("string"))
    return F.coalesce(number, c["t"].cast("string"), c["s"])


def _grams(text: Column, length: Column) -> Column:
    """The distinct substrings of one, two or three characters; a look-ahead finds one at each place."""
    by_length = {n: F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in (1, 2, 3)}
    return F.array_distinct(F.when(length == 1, by_length[1]).when(length == 2, by_length[2]).otherwise(by_length[3]))


def _values_with_pieces(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """(_table, field, _piece, _id) of the values that hold a piece some pattern asks for."""
    wanted = pieces.select(F.col("_af").alias("field"), "_piece").distinct()
    lengths = pieces.select(F.col("_af").alias("field"), "_g").distinct()
    held = texts.join(lengths, "field").select(F.col("result_table").alias("_table"), "field", "_id", F.explode(_grams(F.col("s"), F.col("_g"))).alias("_piece"))
    return held.join(wanted, ["field", "_piece"], "left_semi")


def rarest_pieces(pieces: DataFrame, met: DataFrame, by_table: bool) -> DataFrame:
    """Each pattern with its piece that the fewest values of a table hold. A piece that no value holds
    leaves the pattern without a candidate there."""
    counts = met.groupBy("_table", "field", "_piece").agg(F.count(F.lit(1)).alias("_n"))
    tables = counts.select("_table", F.col("field").alias("_af")).distinct()
    asked = pieces.join(tables, "_af")
    if by_table:
        asked = asked.filter(F.col("_table") == F.col("dataset"))
    counted = asked.withColumnRenamed("_af", "field").join(counts, ["_table", "field", "_piece"], "left")
    best = F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "_piece")).alias("_best")
    return counted.groupBy("_table", "field", "doc_id", "filter_id", "_pattern").agg(best).select("_table", "field", "doc_id", "filter_id", "_pattern", F.col("_best._piece").alias("_piece"))


def range_candidates(ranges: DataFrame, cells: DataFrame, by_table: bool) -> DataFrame:
    """The values that share a bucket with each range, beside it."""
    cuts = bucket_cuts(cells, ranges.select(F.col("_af").alias("_uf")).distinct())
    for end in ("_lo", "_hi"):
        value = F.col(end)
        ranges = ranges.withColumns({
            f"{end}_i": F.when(F.col("col_type").isin(*INTEGERS), value.try_cast("bigint")),
            f"{end}_n": F.when(F.col("col_type").isin(*INTEGERS, "number"), value.try_cast("double")),
            f"{end}_t": F.when(F.col("col_type") == "timestamp", value.try_cast("timestamp_ntz")),
            f"{end}_s": text_key(value),
        })
    same_table = (cuts["result_table"] == ranges["dataset"]) if by_table else F.lit(True)
    placed = ranges.join(cuts.withColumnRenamed("field", "_cf"), (F.col("_cf") == ranges["_af"]) & same_table).withColumnRenamed("result_table", "_table")
    first, last = (bucket_of(order_number(F.col(f"{end}_n"), F.col(f"{end}_t"), F.col(f"{end}_s")), F.col("_cuts")) for end in ("_lo", "_hi"))
    covered = F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>")))
    placed = placed.withColumn("_bucket", covered).drop("_cuts", "_cf")
    dealt = cells.join(cuts, ["result_table", "field"]).withColumn("_cb", bucket_of(order_number(F.col("n"), F.col("t"), F.col("s")), F.col("_cuts"))).drop("_cuts")
    return dealt.join(placed, (dealt["result_table"] == placed["_table"]) & (dealt["field"] == placed["_af"]) & (dealt["_cb"] == placed["_bucket"]))


def values_in_ranges(ranges: DataFrame, cells: DataFrame, by_table: bool) -> DataFrame:
    in_range = (
        F.when(F.col("_lo_i").isNotNull(), F.col("s").try_cast("bigint").between(F.col("_lo_i"), F.col("_hi_i")))
        .when(F.col("_lo_n").isNotNull(), F.col("n").between(F.col("_lo_n"), F.col("_hi_n")))
        .when(F.col("_lo_t").isNotNull(), F.col("t").between(F.col("_lo_t"), F.col("_hi_t")))
        .otherwise(F.col("s").between(F.col("_lo_s"), F.col("_hi_s")))
    )
    return range_candidates(ranges, cells, by_table).filter(F.coalesce(in_range, F.lit(False)))


def match_atoms(atoms: DataFrame, cells: DataFrame, by_table: bool = False) -> DataFrame:
    """(doc_id, filter_id, result_table, _row) for every atom and cell that satisfy it.

    With ``by_table`` the cells of several datasets are matched in one pass: an atom only meets
    cells whose ``result_table`` is its dataset.
    """
    fields_used = atoms.select(F.col("field").alias("_uf")).distinct()
    row_cells = cells.join(fields_used, cells["field"] == fields_used["_uf"], "left_semi").filter(F.col("s").isNotNull())
    row_cells = row_cells.withColumn("_vk", _cell_key(row_cells))
    # Atoms are matched against the distinct values of each field (names, types and codes
    # repeat across many rows); matched values are joined back to their rows at the end. In
    # this frame ``_row`` holds the value key.
    distinct = row_cells.select("result_table", "field", "s", "n", "t", "_vk").distinct()
    cells = cut_lineage(distinct, cells.sparkSession, "request-values").withColumn("_row", F.col("_vk"))

    def same_table(c: DataFrame, a: DataFrame):
        return (c["result_table"] == a["dataset"]) if by_table else F.lit(True)

    out = []

    # equal / = / in: one key per value (equal and = use the first value only).
    eq = atoms.filter(F.col("type").isin("equal", "=", "in"))
    eq_vals = F.when(F.col("type") == "in", F.col("values")).otherwise(F.slice("values", 1, 1))
    eq = eq.select("doc_id", "dataset", "filter_id", F.col("field").alias("_af"), F.explode(eq_vals).alias("_v"), "col_type")
    eq = eq.select("doc_id", "dataset", "filter_id", "_af", _value_key(F.col("_v"), F.col("col_type")).alias("_key")).distinct()
    ck = cells.select("result_table", "_row", "field", _cell_key(cells).alias("_ckey"))
    out.append(
        ck.join(eq, (ck["field"] == eq["_af"]) & (ck["_ckey"] == eq["_key"]) & same_table(ck, eq), "inner").select(
            "doc_id", "filter_id", "result_table", "field", "_row"
        )
    )

    # like: the pieces of the longest literal part of the lower-case pattern.
    lk = atoms.filter(F.col("type") == "like").select("doc_id", "dataset", "filter_id", F.col("field").alias("_af"), F.lower(F.col("values")[0]).alias("_p"))
    chunks = F.split(F.col("_p"), "[%_]")
    longest = F.aggregate(chunks, F.lit(""), lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc))
    lk = lk.withColumn("_literal", longest).withColumn("_g", F.least(F.length("_literal"), F.lit(3))).withColumn("_pattern", like_contains_pattern(F.col("_p")))
    # Values can be long, so their pieces travel with a hash; the candidates fetch the text again.
    texts = cells.select("result_table", "_row", "field", "s", F.xxhash64("result_table", "field", "_vk").alias("_id"))
    pieces = lk.filter(F.col("_g") > 0).select("*", F.explode(_grams(F.col("_literal"), F.col("_g"))).alias("_piece"))
    met = cut_lineage(_values_with_pieces(texts, pieces), cells.sparkSession, "request-pieces")
    candidates = met.join(rarest_pieces(pieces, met, by_table), ["_table", "field", "_piece"])
    out.append(candidates.join(texts, "_id").filter(F.like(F.col("s"), F.col("_pattern"))).select("doc_id", "filter_id", "result_table", texts["field"], "_row"))
    wild = lk.filter(F.col("_g") == 0)
    wc = cells.join(wild, (cells["field"] == wild["_af"]) & same_table(cells, wild), "inner").filter(F.like(F.col("s"), F.col("_pattern")))
    out.append(wc.select("doc_id", "filter_id", "result_table", "field", "_row"))

    # between: expand each range to the buckets it covers, join, then check the exact range.
    bt = atoms.filter(F.col("type") == "between").select(
        "doc_id", "dataset", "filter_id", F.col("field").alias("_af"), "col_type", F.col("values")[0].alias("_lo"), F.col("values")[1].alias("_hi")
    )
    out.append(values_in_ranges(bt, cells, by_table).select("doc_id", "filter_id", "result_table", "field", "_row"))

    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    matched = result.distinct().withColumnRenamed("_row", "_mvk")
    back = row_cells.select(F.col("result_table").alias("_rt"), F.col("field").alias("_rf"), F.col("_vk").alias("_bvk"), "_row")
    joined = matched.join(
        back, (matched["result_table"] == back["_rt"]) & (matched["field"] == back["_rf"]) & (matched["_mvk"] == back["_bvk"]), "inner"
    )
    return joined.select("doc_id", "filter_id", "result_table", "_row")


def answer_rows(valid: DataFrame, dataset: Dataset, fields: DataFrame, names: tuple[str, ...] | None = None) -> DataFrame:
    """(doc_id, result_table, _row) of every valid request and row it selects.

    ``dataset`` may hold the rows of several datasets at once (``names``), each row's
    ``result_table`` being its dataset's name; they are then matched in one pass.
    """
    names = names or (dataset.name,)
    by_table = len(names) > 1 or names[0] != dataset.name
    mine = valid.filter(F.col("dataset").isin(list(names)))
    atoms = atoms_of(mine, fields)
    matches = match_atoms(atoms, dataset.cells, by_table=by_table).distinct()
    per_row = matches.groupBy("doc_id", "result_table", "_row").agg(F.collect_set("filter_id").alias("_matched"))
    selected = (
        per_row.join(mine.select("doc_id", "steps"), "doc_id", "inner")
        .filter(template_holds(F.col("steps"), F.col("_matched")))
        .select("doc_id", "result_table", "_row")
    )
    # Requests without filters take every row of their dataset. The dataset name is one hot
    # key, so rows are spread over salt buckets and each such request is copied to every bucket.
    take_all = mine.filter(F.size("steps") == 0).select("doc_id", F.col("dataset").alias("_ds"))
    take_all = take_all.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(TAKE_ALL_SALTS - 1))))
    ds_of = F.col("result_table") if by_table else F.lit(dataset.name)
    rows = dataset.rows.select("result_table", "_row", ds_of.alias("_ds"), F.pmod(F.xxhash64("_row"), F.lit(TAKE_ALL_SALTS)).alias("_salt"))
    everything = take_all.join(rows, ["_ds", "_salt"], "inner").select("doc_id", "result_table", "_row")
    return selected.unionByName(everything)


def row_text_map(rows: DataFrame, columns: list[str]) -> Column:
    """A row as map column -> trimmed text (null as empty), in column order."""
    schema = {f.name: f.dataType for f in rows.schema.fields}
    values = [export_text(value_as_text(rows[c], schema[c])) for c in columns]
    return F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*values))
