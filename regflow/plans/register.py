"""Register jobs: datasets, request-style filters, joined and decoded values, pivots.

Each job takes a session and the folder holding the tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regflow.operators import eav, pivot, views
from regflow.operators.filters import Filter, filter_template, stringify
from regflow.sources.tables import Register

FILTER_RESULT_COLUMNS = ("building_id", "building_name", "building_type", "completion_cert")


# ---- datasets -------------------------------------------------------------------------------


def building_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The buildings dataset: every building with its twenty columns as stored."""
    return views.building_view(Register(spark, base_dir).building)


def property_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The properties dataset: the main tenant's estates with their place name."""
    r = Register(spark, base_dir)
    return views.property_view(r.estate, r.postal_area)


def person_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The people dataset: the main tenant's persons with role text and company name."""
    r = Register(spark, base_dir)
    return views.person_view(r.person, r.person_role, r.company)


def stringify_buildings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every building column rendered as exported text."""
    return stringify(building_view(spark, base_dir))


# ---- request-style filters on the datasets --------------------------------------------------


def _buildings_matching(spark: SparkSession, base_dir: str, filters, template: str) -> DataFrame:
    return filter_template(building_view(spark, base_dir), filters, template).select(*FILTER_RESULT_COLUMNS)


def filter_equal_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buildings whose type equals ``Skole`` (case and trailing spaces ignored)."""
    return _buildings_matching(spark, base_dir, [Filter.of(1, "building_type", "equal", ["Skole"])], "1")


def filter_contains_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buildings whose name contains the pattern ``sk_le%bygg`` (case ignored)."""
    return _buildings_matching(spark, base_dir, [Filter.of(1, "building_name", "like", ["sk_le%bygg"])], "1")


def filter_in_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buildings whose type is one of Skole, barnehage, Kirke."""
    values = ["Skole", "barnehage  ", "Kirke"]
    return _buildings_matching(spark, base_dir, [Filter.of(1, "building_type", "in", values)], "1")


def filter_between_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buildings with a completion certificate from 1995-01-01 to 1999-01-01 midnight."""
    f = Filter.of(1, "completion_cert", "between", ["1995-01-01", "1999-01-01"])
    return _buildings_matching(spark, base_dir, [f], "1")


def filter_template_buildings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buildings selected by ``1 | (2 & 3)``: name contains "bygg a", or a school or
    kindergarten certified 1995-01-01 .. 1999-01-01."""
    filters = [
        Filter.of(1, "building_name", "like", ["bygg a"]),
        Filter.of(2, "building_type", "in", ["Skole", "Barnehage"]),
        Filter.of(3, "completion_cert", "between", ["1995-01-01", "1999-01-01"]),
    ]
    return _buildings_matching(spark, base_dir, filters, "1 | (2 & 3)")


def property_name_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Properties whose name contains "skole" and place name contains "li", as text."""
    filters = [Filter.of(1, "estate_name", "like", ["skole"]), Filter.of(2, "place_name", "like", ["li"])]
    return stringify(filter_template(property_view(spark, base_dir), filters, "1 & 2"))


def person_name_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """People whose last name contains "berg" and role text contains "leder", as text."""
    filters = [Filter.of(1, "last_name", "like", ["berg"]), Filter.of(2, "role_text", "like", ["leder"])]
    return stringify(filter_template(person_view(spark, base_dir), filters, "1 & 2"))


# ---- joined and decoded values --------------------------------------------------------------


def eav_long_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored value joined to asset, building, estate, asset type and field."""
    r = Register(spark, base_dir)
    return eav.eav_long(r.field_value, r.asset, r.building, r.estate, r.asset_type, r.asset_field)


def latest_controls_before(values: DataFrame, day: str) -> DataFrame:
    """Assets whose latest next-control date lies before ``day``, from joined values. Texts that are
    no real date in either of the two written forms are ignored."""
    text = F.trim("value_text")
    written = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd")).when(
        text.rlike(r"^\d{2}\.\d{2}\.\d{4}\z"), F.try_to_date(text, "dd.MM.yyyy")
    )
    asset = ["asset_id", "building_id", "building_name", "estate_name", "type_code", "type_text"]
    controls = values.filter(F.lower("label") == "neste kontroll").groupBy(*asset).agg(F.max(written).alias("next_control"))
    late = F.date_diff(F.lit(day).cast("date"), "next_control")
    return controls.withColumn("days_overdue", late).filter(F.col("days_overdue") > 0)


def overdue_controls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worklist for inspectors: assets whose next control was due before 2024."""
    return latest_controls_before(eav_long_values(spark, base_dir), "2024-01-01")


def decoded_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined values with the display text of combobox codes."""
    return eav.lookup_choices(eav_long_values(spark, base_dir), Register(spark, base_dir).choice_value)


def lookup_choice_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value rows with the display text of their combobox code (null when none matches)."""
    return decoded_long(spark, base_dir).select("value_id", "value_text", "list_id", "tenant_id", "choice_text")


def decoded_value_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value with its decoded text beside the raw code and text, ordered by label."""
    return eav.decoded_values(decoded_long(spark, base_dir))


def combobox_field_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every combobox field with the values stored for it and their display texts."""
    r = Register(spark, base_dir)
    return eav.choice_field_usage(r.asset_field, r.field_value, r.asset, r.choice_value)


def tenant_choices_in_use(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every use of a main-tenant choice code."""
    r = Register(spark, base_dir)
    return eav.choices_in_use(r.choice_value, r.asset_field, r.field_value, tenant=views.MAIN_TENANT)


def orphan_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values the register join drops, with the first reason."""
    r = Register(spark, base_dir)
    classified = eav.classify_values(r.field_value, r.asset, r.building, r.estate, r.asset_type, r.asset_field)
    return eav.orphan_values(classified)


def conflicting_field_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assets with several different values for one field."""
    return eav.conflicting_field_values(Register(spark, base_dir).field_value)


def unmatched_choice_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored combobox codes without display text for the asset's tenant."""
    return eav.unmatched_choice_codes(decoded_long(spark, base_dir))


# ---- pivots and column lists ----------------------------------------------------------------


def discover_pivot_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels that become pivot columns, from the field definitions."""
    return pivot.discover_fields(Register(spark, base_dir).asset_field)


def pivot_building_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All values pivoted per building name, estate name and asset type."""
    r = Register(spark, base_dir)
    wide = pivot.pivot_attributes(eav_long_values(spark, base_dir), r.asset_field)
    return wide.orderBy("building_name", "type_text")


def _name_contains(long: DataFrame, text: str) -> DataFrame:
    from regflow.operators.filters import filter_like

    return long.filter(F.coalesce(filter_like(long, "building_name", text), F.lit(False)))


def pivot_filtered_before(spark: SparkSession, base_dir: str) -> DataFrame:
    """The attribute pivot over value rows whose building name contains "skole"."""
    r = Register(spark, base_dir)
    return pivot.pivot_attributes(_name_contains(eav_long_values(spark, base_dir), "skole"), r.asset_field)


SELECTED_LABELS = ("Status", "Plassering", "Kontrolldato", "Ukjent felt")


def pivot_selected_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested labels as columns for buildings whose name contains "skole"."""
    r = Register(spark, base_dir)
    return pivot.pivot_selected(_name_contains(eav_long_values(spark, base_dir), "skole"), r.asset_field, SELECTED_LABELS)


def pivot_coded_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows of the hand extinguisher type (SLK) with code and text from one value row."""
    r = Register(spark, base_dir)
    rows = decoded_long(spark, base_dir).filter(F.lower(F.rtrim("type_code")) == F.lit("slk"))
    return pivot.pivot_coded(rows, r.asset_field)


def pivot_by_field_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows per type with columns named by label and field id."""
    r = Register(spark, base_dir)
    return pivot.pivot_by_field_id(decoded_long(spark, base_dir), r.asset_field)


def pivot_fixed_packed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed-list pivot with packed combobox cells."""
    return pivot.pivot_fixed_packed(decoded_long(spark, base_dir))


def split_packed_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packed combobox cells of the fixed pivot split back into code and text."""
    from regflow.functions.text import split_code_text

    packed = pivot_fixed_packed(spark, base_dir)
    status, status_text = split_code_text(F.col("Status_extracolumn"))
    middel, middel_text = split_code_text(F.col("`Type slokkemiddel_extracolumn`"))
    return packed.select(
        *pivot.IDENTITY_KEYS,
        F.coalesce(F.trim("Plassering"), F.lit("")).alias("Plassering"),
        status.alias("status"),
        status_text.alias("status_tekst"),
        middel.alias("middel"),
        middel_text.alias("middel_tekst"),
    )


def collapsed_pivot_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pivot rows that merge several assets."""
    return pivot.collapsed_groups(eav_long_values(spark, base_dir))


def type_column_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each type's wide-table columns."""
    return pivot.type_schemas(Register(spark, base_dir).asset_field)


def type_column_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """All types' columns, de-duplicated, with the types that carry each."""
    return pivot.type_column_union(type_column_schemas(spark, base_dir))


def field_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per field: a column name joining label and field id, and its text twin."""
    return pivot.field_column_names(Register(spark, base_dir).asset_field)


def field_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How completely and how correctly each attribute field is filled in."""
    r = Register(spark, base_dir)
    return eav.field_quality(r.asset_field, r.asset, r.field_value, r.choice_value)
