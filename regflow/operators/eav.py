"""Joining and decoding the attribute values of the register.

The register stores one row per attribute value (``field_value``). Each value belongs to an
asset, the asset to a building and an estate, and is described by an asset type and a field
definition. Combobox fields store a code whose display text lives in ``choice_value``.

Plan shape. ``field_value`` is by far the largest table, so every job here shuffles it at most
once (by ``asset_id``). The asset side is enriched first (asset -> building -> estate -> type),
which shuffles only asset-sized data. Asset types, field definitions and choice lists are
fixed-size lookups; Spark's size-checked broadcast (``autoBroadcastJoinThreshold``) sends them to
every task, with a sort-merge join as the fallback if they ever grow past the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.functions.text import is_combobox, null_fallback, text_key

EAV_COLUMNS = (
    "value_id",
    "asset_id",
    "building_id",
    "estate_id",
    "tenant_id",
    "building_name",
    "building_ref",
    "estate_name",
    "estate_internal_no",
    "type_code",
    "type_text",
    "field_id",
    "label",
    "tag_name",
    "kind",
    "list_id",
    "value_text",
)


def type_lookup(asset_type: DataFrame) -> DataFrame:
    """One row per (type code key, tenant) with the right-trimmed code and text."""
    return asset_type.groupBy(text_key("type_code").alias("_type_key"), F.col("tenant_id").alias("_type_tenant")).agg(
        F.max(F.rtrim("type_code")).alias("type_code"), F.max(F.rtrim("type_text")).alias("type_text")
    )


def field_lookup(asset_field: DataFrame) -> DataFrame:
    """Field definitions keyed by ``field_id`` with the key of their type code."""
    return asset_field.select(
        F.col("field_id").alias("_field_id"),
        text_key("type_code").alias("_field_type_key"),
        F.rtrim("label").alias("label"),
        F.rtrim("tag_name").alias("tag_name"),
        F.trim("kind").alias("kind"),
        F.rtrim("list_id").alias("list_id"),
    )


def choice_lookup(choice_value: DataFrame) -> DataFrame:
    """One row per (list, code, tenant) key; when several rows share a key the greatest text
    wins, and the code shown is that row's."""
    best = F.max(F.struct(F.col("choice_text"), F.col("code")))
    return choice_value.groupBy(
        text_key("list_id").alias("_ch_list"), text_key("code").alias("_ch_code"), F.col("tenant_id").alias("_ch_tenant")
    ).agg(best.alias("_best")).select(
        "_ch_list", "_ch_code", "_ch_tenant", F.col("_best.choice_text").alias("choice_text"), F.col("_best.code").alias("choice_code")
    )


def enriched_assets(asset: DataFrame, building: DataFrame, estate: DataFrame, asset_type: DataFrame) -> DataFrame:
    """Assets that find their building (same estate), estate and asset type; asset-sized."""
    a = asset.select(
        "asset_id",
        F.col("building_id").alias("_a_building"),
        F.col("estate_id").alias("_a_estate"),
        F.col("tenant_id"),
        text_key("type_code").alias("_a_type_key"),
    )
    b = building.select(
        F.col("building_id"),
        F.col("estate_id").alias("_b_estate"),
        F.rtrim("building_name").alias("building_name"),
        F.rtrim("ref_no").alias("building_ref"),
    )
    e = estate.select(
        F.col("estate_id"),
        F.rtrim("estate_name").alias("estate_name"),
        F.rtrim("internal_no").alias("estate_internal_no"),
    )
    t = type_lookup(asset_type)
    # Estates differ greatly in size, so they meet the few buildings; assets are dealt out by building.
    be = b.join(e, b["_b_estate"] == e["estate_id"], "inner")
    abe = a.join(be, (a["_a_building"] == be["building_id"]) & (a["_a_estate"] == be["_b_estate"]), "inner")
    abet = abe.join(t, (abe["_a_type_key"] == t["_type_key"]) & (abe["tenant_id"] == t["_type_tenant"]), "inner")
    return abet.select(
        "asset_id",
        "building_id",
        "estate_id",
        "tenant_id",
        "building_name",
        "building_ref",
        "estate_name",
        "estate_internal_no",
        "type_code",
        "type_text",
        "_type_key",
    )


def eav_long(
    field_value: DataFrame,
    asset: DataFrame,
    building: DataFrame,
    estate: DataFrame,
    asset_type: DataFrame,
    asset_field: DataFrame,
) -> DataFrame:
    """One row per stored value that finds its asset, building, estate, type and field.

    The field must belong to the asset's type (type codes compared ignoring case and trailing
    spaces; the field's tenant is not compared). Text is right-trimmed, ``kind`` fully trimmed,
    ``value_text`` kept as stored. Several rows per asset and field stay.
    """
    assets = enriched_assets(asset, building, estate, asset_type)
    fields = field_lookup(asset_field)
    fv = field_value.select("value_id", F.col("asset_id").alias("_v_asset"), F.col("field_id").alias("_v_field"), "value_text")
    # The texts of the few fields are added after the shuffle by asset, so that they don't travel with it.
    va = fv.join(assets, fv["_v_asset"] == assets["asset_id"], "inner")
    joined = va.join(fields, (va["_v_field"] == fields["_field_id"]) & (va["_type_key"] == fields["_field_type_key"]), "inner")
    return joined.select(
        "value_id",
        "asset_id",
        "building_id",
        "estate_id",
        "tenant_id",
        "building_name",
        "building_ref",
        "estate_name",
        "estate_internal_no",
        "type_code",
        "type_text",
        F.col("_field_id").alias("field_id"),
        "label",
        "tag_name",
        "kind",
        "list_id",
        "value_text",
    )


def lookup_choices(long: DataFrame, choice_value: DataFrame) -> DataFrame:
    """Add ``choice_text`` (as stored) and ``choice_code`` to joined value rows.

    The choice must have the field's list, a code equal to the value and the asset's tenant
    (text compared ignoring case and trailing spaces). Rows without a match keep null; no row is
    dropped or repeated.
    """
    ch = choice_lookup(choice_value)
    cond = (
        (text_key(long["list_id"]) == ch["_ch_list"])
        & (text_key(long["value_text"]) == ch["_ch_code"])
        & (long["tenant_id"] == ch["_ch_tenant"])
    )
    return long.join(ch, cond, "left").drop("_ch_list", "_ch_code", "_ch_tenant")


def decoded_values(decoded_long: DataFrame) -> DataFrame:
    """Long listing: the display text when one matched, else the raw value, right-trimmed,
    beside the matched code and text as stored; ordered by label, then by value id, so that a
    frequent label is sorted by more than one task."""
    return decoded_long.select(
        "value_id",
        "building_name",
        "estate_name",
        "type_code",
        "building_ref",
        "estate_internal_no",
        "type_text",
        "label",
        F.rtrim(null_fallback("choice_text", "value_text")).alias("decoded"),
        "choice_code",
        "choice_text",
    ).orderBy("label", "value_id")


def choice_field_usage(asset_field: DataFrame, field_value: DataFrame, asset: DataFrame, choice_value: DataFrame) -> DataFrame:
    """Every combobox field with each value stored for it and the value's display text.

    A field never filled in gives one row with null value. The values are joined to the
    (broadcast) combobox fields without shuffling them; the unused fields come from an anti
    join against the distinct used field ids, a tiny aggregate.
    """
    fields = asset_field.filter(is_combobox("kind")).select(
        F.col("field_id"), F.trim("label").alias("label"), "type_code", F.col("list_id").alias("_list")
    )
    fv = field_value.select("value_id", "asset_id", F.col("field_id").alias("_v_field"), "value_text")
    used = fv.join(fields, fv["_v_field"] == fields["field_id"], "inner")
    a = asset.select(F.col("asset_id").alias("_a_id"), F.col("tenant_id").alias("_a_tenant"))
    with_asset = used.join(a, used["asset_id"] == a["_a_id"], "left")
    ch = choice_lookup(choice_value)
    cond = (
        (text_key(with_asset["_list"]) == ch["_ch_list"])
        & (text_key(with_asset["value_text"]) == ch["_ch_code"])
        & (with_asset["_a_tenant"] == ch["_ch_tenant"])
    )
    rows = with_asset.join(ch, cond, "left").select(
        "field_id", "label", "type_code", "value_id", F.trim("choice_text").alias("choice_text")
    )
    used_ids = used.select(F.col("field_id").alias("_used")).distinct()
    unused = fields.join(used_ids, fields["field_id"] == used_ids["_used"], "left_anti").select(
        "field_id", "label", "type_code", F.lit(None).cast("bigint").alias("value_id"), F.lit(None).cast("string").alias("choice_text")
    )
    return rows.unionByName(unused)


def choices_in_use(choice_value: DataFrame, asset_field: DataFrame, field_value: DataFrame, tenant: int = 30) -> DataFrame:
    """Every use of a tenant's choice code: the choice, a field of that tenant offering its list,
    and each value of that field holding the code (text compared ignoring case and trailing
    spaces). The small choice x field product is broadcast; values stream through a hash join
    on (field, code key)."""
    ch = choice_value.filter(F.col("tenant_id") == F.lit(tenant)).select(
        "list_id", "code", "choice_text", F.col("tenant_id").alias("_c_tenant")
    )
    fl = asset_field.select(
        "field_id", "type_code", "label", F.col("tenant_id").alias("_f_tenant"), F.col("list_id").alias("_f_list")
    )
    offered = ch.join(fl, (ch["_c_tenant"] == fl["_f_tenant"]) & (text_key(ch["list_id"]) == text_key(fl["_f_list"])), "inner")
    offered = offered.withColumn("_code_key", text_key("code"))
    fv = field_value.select("value_id", "asset_id", F.col("field_id").alias("_v_field"), "value_text")
    hits = fv.join(
        offered,
        (fv["_v_field"] == offered["field_id"]) & (text_key(fv["value_text"]) == offered["_code_key"]),
        "inner",
    )
    return hits.select("list_id", "code", "choice_text", "field_id", "type_code", "label", "value_id", "asset_id", "value_text")


def classify_values(
    field_value: DataFrame,
    asset: DataFrame,
    building: DataFrame,
    estate: DataFrame,
    asset_type: DataFrame,
    asset_field: DataFrame,
) -> DataFrame:
    """Every value with the first reason the register join drops it (null when it is kept).

    Reasons, in order: no_asset, no_building, estate_mismatch, no_estate, no_type, no_field,
    field_type_mismatch. The asset side is classified first (asset-sized joins), so the values
    are shuffled once, by asset id.
    """
    a = asset.select(
        F.col("asset_id").alias("_a_id"),
        F.col("building_id").alias("_a_building"),
        F.col("estate_id").alias("_a_estate"),
        F.col("tenant_id").alias("_a_tenant"),
        text_key("type_code").alias("_a_type_key"),
    )
    b = building.select(F.col("building_id").alias("_b_id"), F.col("estate_id").alias("_b_estate"))
    e = estate.select(F.col("estate_id").alias("_e_id"))
    t = type_lookup(asset_type).select("_type_key", "_type_tenant", F.lit(True).alias("_t_found"))
    ab = a.join(b, a["_a_building"] == b["_b_id"], "left")
    abe = ab.join(e, ab["_a_estate"] == e["_e_id"], "left")
    abet = abe.join(t, (abe["_a_type_key"] == t["_type_key"]) & (abe["_a_tenant"] == t["_type_tenant"]), "left")
    asset_reason = (
        F.when(F.col("_b_id").isNull(), F.lit("no_building"))
        .when(~F.coalesce(F.col("_b_estate") == F.col("_a_estate"), F.lit(False)), F.lit("estate_mismatch"))
        .when(F.col("_e_id").isNull(), F.lit("no_estate"))
        .when(F.col("_t_found").isNull(), F.lit("no_type"))
    )
    classified_assets = abet.select("_a_id", "_a_type_key", asset_reason.alias("_asset_reason"))
    fields = field_lookup(asset_field).select("_field_id", "_field_type_key")
    fv = field_value.select("value_id", F.col("asset_id").alias("_v_asset"), F.col("field_id").alias("_v_field"))
    va = fv.join(classified_assets, fv["_v_asset"] == classified_assets["_a_id"], "left")
    joined = va.join(fields, va["_v_field"] == fields["_field_id"], "left")
    reason = (
        F.when(F.col("_a_id").isNull(), F.lit("no_asset"))
        .when(F.col("_asset_reason").isNotNull(), F.col("_asset_reason"))
        .when(F.col("_field_id").isNull(), F.lit("no_field"))
        .when(F.col("_field_type_key") != F.col("_a_type_key"), F.lit("field_type_mismatch"))
    )
    return joined.select("value_id", reason.alias("reason"))


def orphan_values(classified: DataFrame) -> DataFrame:
    """Values the register join drops, each with its first failing reason."""
    return classified.filter(F.col("reason").isNotNull())


def conflicting_field_values(field_value: DataFrame) -> DataFrame:
    """Assets holding two or more distinct values (trailing spaces removed, case counting) for
    one field. Groups are one asset and one field, so they stay small; the distinct values are
    reduced map-side before the shuffle."""
    per_pair = field_value.groupBy("asset_id", "field_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set(F.rtrim("value_text"))).alias("values"),
    )
    return per_pair.filter(F.size("values") >= 2).select(
        "asset_id", "field_id", "n_rows", "values", F.element_at("values", -1).alias("kept")
    )


def unmatched_choice_codes(decoded_long: DataFrame) -> DataFrame:
    """Combobox codes stored on assets that have no display text for the asset's tenant."""
    code = F.trim("value_text")
    rows = decoded_long.filter(
        is_combobox("kind") & F.col("value_text").isNotNull() & (code != F.lit("")) & F.col("choice_text").isNull()
    )
    return rows.groupBy("type_code", "tenant_id", "list_id", code.alias("code")).agg(F.count(F.lit(1)).alias("n_values"))


def fits_kind(value, kind) -> Column:
    """Whether a value is what its field's kind asks for: a date that exists, or a number. Other kinds take
    any value; null for comboboxes, whose codes need a display text."""
    v, k = F.trim(value), F.lower(F.trim(kind))
    date = F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(v, "yyyy-MM-dd")).when(v.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(v, "dd.MM.yyyy"))
    return F.when(k == "date", date.isNotNull()).when(k == "number", v.rlike(r"^-?[0-9]+([.,][0-9]+)?$")).when(k == "combobox", F.lit(None)).otherwise(F.lit(True))


def field_quality(asset_field: DataFrame, asset: DataFrame, field_value: DataFrame, choice_value: DataFrame) -> DataFrame:
    """For each field definition: the assets of its type, those with a value, their values, and the values
    that don't fit the field's kind. Dates and numbers are judged before the values meet their assets, so
    only the codes of comboboxes travel there. Values are first counted for each asset, so a much used field
    is spread over many tasks."""
    fields = field_lookup(asset_field).select("_field_id", "_field_type_key", "kind", "list_id").distinct()
    assets = asset.select("asset_id", "tenant_id", text_key("type_code").alias("_type_key"))
    filled = field_value.filter(F.trim("value_text") != "").select("asset_id", F.col("field_id").alias("_field_id"), "value_text")
    code = F.when(is_combobox("kind"), F.col("value_text")).alias("value_text")
    judged = filled.join(fields, "_field_id").select("asset_id", "_field_id", "_field_type_key", "list_id", code, fits_kind("value_text", "kind").alias("_fits"))
    placed = judged.join(assets, "asset_id").filter(F.col("_field_type_key") == F.col("_type_key"))
    invalid = F.count_if(~F.coalesce("_fits", F.col("choice_text").isNotNull()))
    per_asset = lookup_choices(placed, choice_value).groupBy("_field_id", "asset_id").agg(F.count(F.lit(1)).alias("n"), invalid.alias("bad"))
    used = per_asset.groupBy("_field_id").agg(F.count(F.lit(1)).alias("filled_assets"), F.sum("n").alias("filled_values"), F.sum("bad").alias("invalid_values"))
    sizes = assets.groupBy("_type_key").agg(F.count(F.lit(1)).alias("assets"))
    named = asset_field.select("field_id", F.trim("type_code").alias("type_code"), F.trim("label").alias("label"), text_key("type_code").alias("_type_key"))
    joined = named.join(sizes, "_type_key", "left").join(used, named["field_id"] == used["_field_id"], "left")
    counts = ("assets", "filled_assets", "filled_values", "invalid_values")
    return joined.select("field_id", "type_code", "label", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
