"""Long-to-wide pivots of attribute values, and the column lists they produce.

Pivot groups are identified by text keys (case and trailing spaces ignored); each group shows the
greatest trimmed spelling of its identity columns. The values of each asset are gathered first, where
the register join left them, so that only one row per asset travels to its group, and the identity
columns with it once. The wide result is a ``map<string,string>`` per row: the set of columns
comes from the data, and a map keeps the plan schema fixed while still writing one real column
per field when a table is materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.functions.text import PACK_SEPARATOR, field_column_name, is_combobox, text_key, text_twin

ATTRIBUTE_KEYS = ("building_name", "estate_name", "type_code", "type_text")
IDENTITY_KEYS = ("building_name", "building_ref", "estate_name", "estate_internal_no", "type_code", "type_text")


def label_key(c) -> Column:
    return F.lower(F.trim(c if isinstance(c, Column) else F.col(c)))


def discover_fields(asset_field: DataFrame) -> DataFrame:
    """Distinct labels of the field definitions (used or not), case ignored, each shown by its
    greatest trimmed spelling; empty labels dropped."""
    return (
        asset_field.select(F.trim("label").alias("_l"))
        .filter(F.col("_l") != F.lit(""))
        .groupBy(F.lower("_l").alias("_label_key"))
        .agg(F.max("_l").alias("label"))
        .select("label")
    )


def _group_keys(keys: Sequence[str]) -> list[Column]:
    return [text_key(k).alias(f"_k_{k}") for k in keys]


def _group_display(keys: Sequence[str]) -> list[Column]:
    return [F.max(F.trim(k)).alias(k) for k in keys]


def greatest_entries(entries: Column) -> Column:
    """A map from an ascending array of (``key``, ``value``): each key with its last, so greatest, value."""
    last = F.filter(entries, lambda e, i: F.coalesce(F.get(entries, i + 1)["key"] != e["key"], F.lit(True)))
    return F.map_from_entries(last)


def gather_groups(rows: DataFrame, keys: Sequence[str], name: Column, value: Column) -> DataFrame:
    """One row per group of ``keys``: its keys (``_k_<column>``), the greatest trimmed spelling of each
    column, and ``_found``, which maps each name to the greatest value of the group's rows. Rows without a
    name or value keep their group. ``rows`` are value rows, gathered by ``asset_id`` first if they have it."""
    entry = F.when(name.isNotNull() & value.isNotNull(), F.struct(name.alias("key"), value.alias("value")))
    own = [c for c in ("asset_id", *keys) if c in rows.columns]
    assets = rows.select(*own, entry.alias("_entry")).groupBy(*own).agg(F.collect_set("_entry").alias("_entries"))
    groups = assets.groupBy(*_group_keys(keys)).agg(*_group_display(keys), F.array_sort(F.flatten(F.collect_list("_entries"))).alias("_sorted"))
    return groups.withColumn("_found", greatest_entries(F.col("_sorted"))).drop("_sorted")


def pivot_attributes(long: DataFrame, asset_field: DataFrame, keys: Sequence[str] = ATTRIBUTE_KEYS) -> DataFrame:
    """One row per group of ``keys`` with ``attributes``: label -> greatest trimmed value.

    Labels equal ignoring case are one label, spelled as :func:`discover_fields` spells it.
    Labels with no non-null value in the group are absent from the map. Filters meant to run
    before the pivot are applied to ``long`` by the caller.
    """
    labels = discover_fields(asset_field).select(label_key("label").alias("_lk"), F.col("label").alias("_label"))
    rows = long.withColumn("_lk", label_key("label")).join(labels, "_lk", "inner")
    grouped = gather_groups(rows, keys, F.col("_label"), F.trim("value_text"))
    return grouped.select(*[F.coalesce(F.col(k), F.lit("")).alias(k) for k in keys], F.col("_found").alias("attributes"))


def pivot_selected(
    long: DataFrame, asset_field: DataFrame, wanted: Sequence[str], keys: Sequence[str] = ATTRIBUTE_KEYS
) -> DataFrame:
    """Pivot with one column per wanted label that exists (case ignored); unknown labels give
    no column. Rows are not pre-filtered by label, so groups without any wanted label still
    appear, with null columns.

    The wanted labels become output columns, so the driver reads which of them exist from the
    fixed-size field definitions (a handful of names, never data rows).
    """
    wanted_keys = [w.strip().lower() for w in wanted]
    existing = {
        r["_lk"]: r["label"]
        for r in discover_fields(asset_field)
        .select(label_key("label").alias("_lk"), "label")
        .filter(F.col("_lk").isin(wanted_keys))
        .collect()
    }
    selected: list[tuple[str, str]] = []
    for w, k in zip(wanted, wanted_keys):
        if k in existing and all(k != s for s, _ in selected):
            selected.append((k, existing[k]))
    rows = long.select(*keys, "value_text", label_key("label").alias("_lk"))
    aggs = [F.max(F.when(F.col("_lk") == F.lit(k), F.trim("value_text"))).alias(name) for k, name in selected]
    grouped = rows.groupBy(*_group_keys(keys)).agg(*_group_display(keys), *aggs)
    return grouped.select(*[F.coalesce(F.col(k), F.lit("")).alias(k) for k in keys], *[F.col(f"`{n}`") for _, n in selected])


def type_columns(asset_field: DataFrame) -> DataFrame:
    """Per type key: the tags of the type's fields and which of them are comboboxes."""
    return asset_field.groupBy(text_key("type_code").alias("_type_key")).agg(
        F.array_sort(F.collect_set(F.trim("tag_name"))).alias("_tags"),
        F.array_sort(F.collect_set(F.when(is_combobox("kind"), F.trim("tag_name")))).alias("_combo_tags"),
    )


def _coded_groups(decoded_long: DataFrame, name: Column, keys: Sequence[str]) -> DataFrame:
    """Groups whose ``_found`` maps each column name to the greatest trimmed value with its row's text."""
    value = F.trim("value_text")
    coded = F.when(value.isNotNull(), F.struct(value.alias("_v"), F.trim("choice_text").alias("_t")))
    return gather_groups(decoded_long, keys, name, coded).withColumn("_type_key", F.col("_k_type_code"))


def pivot_coded(decoded_long: DataFrame, asset_field: DataFrame, keys: Sequence[str] = IDENTITY_KEYS, keep_keys: bool = False) -> DataFrame:
    """Wide rows per asset type: ``fields`` maps each trimmed tag of the type's fields to the
    greatest trimmed value among the group's rows of that tag (else ``""``); a combobox tag also
    maps ``<tag>_tekst`` to the display text of that same row (``""`` when unmatched), so code
    and text never come from different rows.
    """
    kcols = [f"_k_{k}" for k in keys]
    grouped = _coded_groups(decoded_long, F.trim("tag_name"), keys)
    cols = type_columns(asset_field)
    joined = grouped.join(cols, "_type_key", "left")
    tags = F.coalesce(F.col("_tags"), F.array().cast("array<string>"))
    combo = F.coalesce(F.col("_combo_tags"), F.array().cast("array<string>"))
    value_map = F.map_from_arrays(tags, F.transform(tags, lambda t: F.coalesce(F.col("_found")[t]["_v"], F.lit(""))))
    text_map = F.map_from_arrays(
        F.transform(combo, lambda t: F.concat(t, F.lit("_tekst"))),
        F.transform(combo, lambda t: F.coalesce(F.col("_found")[t]["_t"], F.lit(""))),
    )
    # A tag may be called like another one's text; the field's own value wins.
    only_texts = F.map_filter(text_map, lambda name, _: ~F.array_contains(tags, name))
    return joined.select(
        *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in keys],
        F.map_concat(value_map, only_texts).alias("fields"),
        *(kcols if keep_keys else []),
    )


def group_key_columns(keys: Sequence[str] = IDENTITY_KEYS) -> list[Column]:
    """The pivot group key of value rows (``_k_<column>``), as :func:`pivot_coded` groups."""
    return _group_keys(keys)


def pivot_by_field_id(decoded_long: DataFrame, asset_field: DataFrame, keys: Sequence[str] = IDENTITY_KEYS) -> DataFrame:
    """As :func:`pivot_coded`, but columns are named ``<label>_<field id>`` (and
    ``<label>_<field id>_tekst`` for comboboxes), so equal labels of different fields stay apart."""
    grouped = _coded_groups(decoded_long, field_column_name("label", "field_id"), keys)
    names = asset_field.groupBy(text_key("type_code").alias("_type_key")).agg(
        F.array_sort(F.collect_set(field_column_name("label", "field_id"))).alias("_tags"),
        F.array_sort(F.collect_set(F.when(is_combobox("kind"), field_column_name("label", "field_id")))).alias("_combo_tags"),
    )
    joined = grouped.join(names, "_type_key", "left")
    tags = F.coalesce(F.col("_tags"), F.array().cast("array<string>"))
    combo = F.coalesce(F.col("_combo_tags"), F.array().cast("array<string>"))
    value_map = F.map_from_arrays(tags, F.transform(tags, lambda t: F.coalesce(F.col("_found")[t]["_v"], F.lit(""))))
    text_map = F.map_from_arrays(
        F.transform(combo, lambda t: F.concat(t, F.lit("_tekst"))),
        F.transform(combo, lambda t: F.coalesce(F.col("_found")[t]["_t"], F.lit(""))),
    )
    return joined.select(
        *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in keys],
        F.map_concat(value_map, text_map).alias("fields"),
    )


# The fixed column list of the packed pivot: a text field and two combobox fields. Combobox
# columns carry the suffix below and hold code, separator and display text in one cell.
PACKED_COMBO_SUFFIX = "_extracolumn"
PACKED_COLUMNS = ("Plassering", "Status_extracolumn", "Type slokkemiddel_extracolumn")


def pivot_fixed_packed(decoded_long: DataFrame, columns: Sequence[str] = PACKED_COLUMNS, keys: Sequence[str] = IDENTITY_KEYS) -> DataFrame:
    """Pivot on a fixed column list where a combobox cell packs its code and display text as
    ``code-@-@-text`` (right-trimmed; a null code gives a null cell) and a combobox column name
    carries the ``_extracolumn`` suffix. Each cell is the greatest packed value of the group."""
    combo = is_combobox("kind")
    name = F.concat(F.rtrim("label"), F.when(combo, F.lit(PACKED_COMBO_SUFFIX)).otherwise(F.lit("")))
    cell = F.when(
        combo,
        F.concat(F.rtrim("value_text"), F.lit(PACK_SEPARATOR), F.rtrim(F.coalesce(F.col("choice_text"), F.lit("")))),
    ).otherwise(F.rtrim("value_text"))
    rows = decoded_long.select(*keys, label_key(name).alias("_nk"), cell.alias("_cell"))
    aggs = [F.max(F.when(F.col("_nk") == F.lit(c.strip().lower()), F.col("_cell"))).alias(c) for c in columns]
    grouped = rows.groupBy(*_group_keys(keys)).agg(*_group_display(keys), *aggs)
    return grouped.select(*[F.coalesce(F.col(k), F.lit("")).alias(k) for k in keys], *[F.col(f"`{c}`") for c in columns])



def type_schemas(asset_field: DataFrame) -> DataFrame:
    """Each type's wide-table columns: one per trimmed tag, plus ``<tag>_tekst`` per combobox."""
    tag = F.trim("tag_name")
    base = asset_field.select(F.trim("type_code").alias("type_code"), tag.alias("column_name"), F.lit(False).alias("is_text"))
    twins = asset_field.filter(is_combobox("kind")).select(
        F.trim("type_code").alias("type_code"), F.concat(tag, F.lit("_tekst")).alias("column_name"), F.lit(True).alias("is_text")
    )
    return base.unionByName(twins).distinct()


def type_column_union(schemas: DataFrame) -> DataFrame:
    """The distinct columns over all types, with the types that carry each, ascending."""
    return schemas.groupBy("column_name").agg(F.array_sort(F.collect_set("type_code")).alias("types"))


def field_column_names(asset_field: DataFrame) -> DataFrame:
    """Per field: ``<label>_<field id>`` and, for comboboxes, its ``_tekst`` twin."""
    name = field_column_name("label", "field_id")
    return asset_field.select(
        "field_id",
        "type_code",
        name.alias("column_name"),
        text_twin(name, is_combobox("kind")).alias("text_column"),
    )


def collapsed_groups(long: DataFrame, keys: Sequence[str] = ATTRIBUTE_KEYS) -> DataFrame:
    """Pivot groups holding values of more than one asset, with their asset ids ascending.

    The rows of each asset are made one first, where the register join left them.
    """
    assets = long.select("asset_id", *keys).distinct()
    grouped = assets.groupBy(*_group_keys(keys)).agg(*_group_display(keys), F.array_sort(F.collect_set("asset_id")).alias("asset_ids"))
    return grouped.filter(F.size("asset_ids") > 1).select(
        *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in keys], F.size("asset_ids").cast("bigint").alias("n_assets"), "asset_ids"
    )
