"""Message envelopes: JSON and XML ``RTW`` envelopes as DataFrame columns.

An envelope is ``{"RTW": {TIMESTAMP, SENDER|SENTFROM, RECEIVER|MOTTAKER, TOPIC|TEMA, REFID,
PAYLOAD}}``; PAYLOAD is an object or a string holding one. The XML form has the same children,
URL-encoded text and a flat PAYLOAD. Everything is parsed with ``from_json`` / ``from_xml`` and
reshaped with built-in map and array functions, so a malformed row gives nulls (and a reason),
never a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.functions.text import col_of, form_encode, trim_control, url_decode_lenient

HEADER_NAMES = ("TIMESTAMP", "SENDER", "SENTFROM", "RECEIVER", "MOTTAKER", "TOPIC", "TEMA", "REFID")

# The root object with RTW read as a map keeps every member of RTW, in document order, as text:
# strings as they are, everything else as compact JSON.
_ROOT_AS_MAP = "RTW map<string,string>"

_XML_SCHEMA = ", ".join(f"{h} string" for h in HEADER_NAMES) + ", PAYLOAD map<string,string>, _corrupt_record string"
# Element text is kept as stored (surrounding spaces included), as XPath reads it.
_XML_OPTIONS = {"rowTag": "RTW", "columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}

# An XML name: a letter or underscore, then letters, digits, dot, hyphen or underscore.
_XML_NAME = r"^[\p{L}_][\p{L}\p{N}._-]*$"


def trimmed_body(c="body") -> Column:
    return trim_control(col_of(c))


def rtw_members(c="body") -> Column:
    """``RTW`` as map<string,string>; null unless the text is a JSON object whose RTW is one."""
    return F.from_json(compact_json(trimmed_body(c)), _ROOT_AS_MAP)["RTW"]


def compact_json(text) -> Column:
    """Text holding one JSON value and nothing else, rewritten compactly (no spaces, member order kept,
    non-ASCII unescaped); null for any other text.

    Spark's reader stops after the first value. So the text is read as a member of an object and as an
    item of a list: what follows the value can close one of them, but not both."""
    t = col_of(text)
    strict = {"allowSingleQuotes": "false"}
    member = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), "map<string,string>", strict)
    items = F.from_json(F.concat(F.lit("["), t, F.lit("]")), "array<string>", strict)
    return F.when((F.size(member) == 1) & (F.size(items) == 1), member["v"])


def object_members(text) -> Column:
    """The members of a JSON object as map<string,string>, the last of those with the same name; null for
    any other text."""
    members = F.from_json(compact_json(text), "map<string,string>")
    names = F.map_keys(members)
    last = F.filter(F.map_entries(members), lambda m, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), m["key"]))
    return F.when(F.size(F.array_distinct(names)) < F.size(names), F.map_from_entries(last)).otherwise(members)


def payload_object_text(payload) -> Column:
    """The payload as the compact text of a JSON object, or null when it is not one."""
    return F.when(trim_control(payload).startswith("{"), compact_json(payload))


def with_envelope(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_rtw`` (the members of RTW) and the unwrapped header and payload columns."""
    rtw = rtw_members(body)
    return df.withColumn("_rtw", rtw).select(
        "*",
        F.col("_rtw")["TIMESTAMP"].alias("ts"),
        F.coalesce(F.col("_rtw")["SENDER"], F.col("_rtw")["SENTFROM"]).alias("sender"),
        F.coalesce(F.col("_rtw")["RECEIVER"], F.col("_rtw")["MOTTAKER"]).alias("receiver"),
        F.coalesce(F.col("_rtw")["TOPIC"], F.col("_rtw")["TEMA"]).alias("topic"),
        F.col("_rtw")["REFID"].alias("refid"),
        F.col("_rtw")["PAYLOAD"].alias("payload"),
    )


def unwrap_envelopes(df: DataFrame, body: str = "body") -> DataFrame:
    """Rows whose trimmed body is a JSON envelope, with header fields and payload text.

    Both header dialects are read (SENDER or SENTFROM, RECEIVER or MOTTAKER, TOPIC or TEMA). A
    string PAYLOAD is returned as that string, an object as its JSON text.
    """
    return with_envelope(df, body).filter(F.col("_rtw").isNotNull()).drop("_rtw")


def payload_key_values(envelopes: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per payload member whose trimmed key is not empty.

    Values are text: strings as they are, numbers and booleans in JSON form, objects and arrays as
    compact JSON, JSON null as null. A payload that is not a JSON object gives no rows.
    """
    exploded = envelopes.select("*", F.explode(object_members(payload)).alias("key", "value"))
    return exploded.filter(F.trim(F.col("key")) != F.lit(""))


def key_value_line(key="key", value="value") -> Column:
    """``key :  value`` (null value as empty)."""
    return F.concat(col_of(key), F.lit(" :  "), F.coalesce(col_of(value), F.lit("")))


def form_body(fields) -> Column:
    """``NAME=value&...`` over a map of fields in ascending name order, values form-encoded."""
    m = col_of(fields)
    names = F.array_sort(F.map_keys(m))
    pairs = F.transform(names, lambda k: F.concat(k, F.lit("="), form_encode(F.coalesce(m[k], F.lit("")))))
    return F.array_join(pairs, "&")


def json_form_fields(rtw) -> Column:
    """The members of a JSON envelope as form fields: header text, PAYLOAD as compact JSON (a
    PAYLOAD string holding JSON is parsed first)."""
    m = col_of(rtw)
    return F.transform_values(
        m,
        lambda k, v: F.when(k == F.lit("PAYLOAD"), F.coalesce(payload_object_text(v), v)).otherwise(v),
    )


def is_xml_envelope_text(body="body") -> Column:
    """Trimmed body starts with ``<`` and its root element is RTW."""
    return trimmed_body(body).rlike(r"^(<\?xml[^>]*\?>\s*)?<RTW[\s/>]")


def with_xml_envelope(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_x`` (headers and payload read from XML) and ``_xml_ok`` (root RTW, well formed)."""
    parsed = F.from_xml(trimmed_body(body), _XML_SCHEMA, _XML_OPTIONS)
    out = df.withColumn("_x", F.when(is_xml_envelope_text(body), parsed))
    return out.withColumn("_xml_ok", F.col("_x").isNotNull() & F.col("_x._corrupt_record").isNull())


def xml_children(body="body") -> Column:
    """Text of every child element of RTW but PAYLOAD, by name, as map<string,string>: entities
    resolved, the last of repeated names, and without the tags of elements inside it. Only for
    well-formed envelopes."""
    b = trimmed_body(body)
    document = F.concat(F.lit("<DOC>"), F.regexp_replace(b, r"^<\?xml[^>]*\?>\s*", ""), F.lit("</DOC>"))
    parsed = F.from_xml(document, "RTW map<string,string>", {"rowTag": "DOC", "ignoreSurroundingSpaces": "false", "attributePrefix": "@"})
    children = F.map_filter(F.coalesce(parsed["RTW"], F.create_map().cast("map<string,string>")), lambda k, v: (k != F.lit("PAYLOAD")) & ~k.startswith("@"))
    has_inner = F.xpath_boolean(b, F.lit("count(/RTW/*[not(self::PAYLOAD)]/*) > 0"))
    return F.when(has_inner, F.transform_values(children, lambda k, v: F.regexp_replace(v, r"</?[\p{L}_][^<>]*>", ""))).otherwise(children)


def _ordered_payload(body: Column, payload_map: Column) -> Column:
    """Payload members ordered as their elements appear in the document."""
    start = F.instr(body, "<PAYLOAD")
    entries = F.map_entries(payload_map)

    def pos(e):
        return F.position(F.concat(F.lit("<"), e["key"], F.lit(">")), body, start)

    return F.array_sort(entries, lambda a, b: (pos(a) - pos(b)).cast("int"))


def read_xml_envelopes(df: DataFrame, body: str = "body") -> DataFrame:
    """Well-formed XML envelopes with URL-decoded header columns and payload map."""
    x = with_xml_envelope(df, body).filter(F.col("_xml_ok"))
    dec = url_decode_lenient
    return x.select(
        "*",
        dec(F.col("_x.TIMESTAMP")).alias("ts"),
        dec(F.coalesce(F.col("_x.SENDER"), F.col("_x.SENTFROM"))).alias("sender"),
        dec(F.coalesce(F.col("_x.RECEIVER"), F.col("_x.MOTTAKER"))).alias("receiver"),
        dec(F.coalesce(F.col("_x.TOPIC"), F.col("_x.TEMA"))).alias("topic"),
        dec(F.col("_x.REFID")).alias("refid"),
        F.transform_values(F.col("_x.PAYLOAD"), lambda k, v: url_decode_lenient(v)).alias("payload_map"),
    )


def xml_envelope_fields(xml_rows: DataFrame, body: str = "body") -> DataFrame:
    """One row per child element of RTW with its whole text content, URL-decoded.

    For PAYLOAD the text is the texts of its children joined with nothing between. When a child
    name repeats, the last one counts. Only rows already known to be well-formed XML are read.
    """
    b = trimmed_body(body)
    payload = F.when(
        F.xpath_boolean(b, F.lit("count(/RTW/PAYLOAD) > 0")), F.create_map(F.lit("PAYLOAD"), F.xpath_string(b, F.lit("/RTW/PAYLOAD[last()]")))
    ).otherwise(F.create_map().cast("map<string,string>"))
    fields = F.transform_values(F.map_concat(xml_children(body), payload), lambda k, v: url_decode_lenient(v))
    return xml_rows.select("*", F.explode(fields).alias("name", "value"))


def xml_to_json(body="body") -> Column:
    """A JSON envelope ``{"RTW": {...}}`` from a parsed XML envelope: one string member per child
    (text as stored, entities resolved, no URL decoding) and PAYLOAD as an object of texts."""
    b = trimmed_body(body)
    payload = F.coalesce(F.to_json(F.map_from_entries(_ordered_payload(b, F.col("_x.PAYLOAD")))), F.lit("{}"))
    # Members of two types make no map, so the object's text is put together from its parts.
    members = F.regexp_replace(F.to_json(xml_children(body)), r"^\{|\}$", "")
    return F.concat(F.lit('{"RTW":{'), members, F.when(members != "", F.lit(",")).otherwise(F.lit("")), F.lit('"PAYLOAD":'), payload, F.lit("}}"))


def xml_form_fields(body="body") -> Column:
    """The children of an XML envelope as form fields: URL-decoded header text, PAYLOAD as a
    compact JSON object of its decoded child texts (keys in document order)."""
    b = trimmed_body(body)
    texts = F.transform_values(xml_children(body), lambda k, v: url_decode_lenient(v))
    ordered = _ordered_payload(b, F.transform_values(F.col("_x.PAYLOAD"), lambda k, v: url_decode_lenient(v)))
    payload_json = F.to_json(F.map_from_entries(ordered))
    has_payload = F.xpath_boolean(b, F.lit("count(/RTW/PAYLOAD) > 0"))
    return F.when(has_payload, F.map_concat(texts, F.create_map(F.lit("PAYLOAD"), F.coalesce(payload_json, F.lit("{}"))))).otherwise(texts)


def json_to_xml(rtw) -> Column:
    """An XML envelope from the members of a JSON envelope: one element per header field and a
    PAYLOAD element per payload key (a payload string is parsed first). Text is escaped; payload
    keys that are not XML names are dropped."""
    m = col_of(rtw)
    payload = F.from_json(F.coalesce(payload_object_text(m["PAYLOAD"]), F.lit("{}")), "map<string,string>")
    payload = F.map_filter(payload, lambda k, v: k.rlike(_XML_NAME))
    headers = [m[h].alias(h) for h in HEADER_NAMES]
    return F.to_xml(F.struct(*headers, payload.alias("PAYLOAD")), {"rowTag": "RTW"})


__all__ = [
    "HEADER_NAMES",
    "compact_json",
    "form_body",
    "is_xml_envelope_text",
    "json_form_fields",
    "json_to_xml",
    "key_value_line",
    "object_members",
    "payload_key_values",
    "payload_object_text",
    "read_xml_envelopes",
    "rtw_members",
    "trimmed_body",
    "unwrap_envelopes",
    "with_envelope",
    "with_xml_envelope",
    "xml_children",
    "xml_envelope_fields",
    "xml_form_fields",
    "xml_to_json",
]
