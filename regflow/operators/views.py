"""The flat datasets a request can name: buildings, properties and people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regflow.functions.text import text_key

MAIN_TENANT = 30

BUILDING_COLUMNS = (
    "building_id",
    "estate_id",
    "building_name",
    "street",
    "municipality",
    "cadastre",
    "building_type",
    "year_built",
    "completion_cert",
    "extension",
    "rehabilitated",
    "construction",
    "footprint",
    "gross_area",
    "floors",
    "basement_attic",
    "special_fire_object",
    "ref_no",
    "listed",
    "rehab_year",
)


def building_view(building: DataFrame) -> DataFrame:
    """Every building with its fixed list of twenty columns, values as stored."""
    return building.select(*BUILDING_COLUMNS)


def property_view(estate: DataFrame, postal_area: DataFrame, tenant: int = MAIN_TENANT) -> DataFrame:
    """One tenant's estates with the place name of their postcode.

    The postcode is matched ignoring trailing spaces; an estate with a null or unknown postcode
    is kept with a null place name. ``postal_area`` is a fixed-size lookup, so Spark broadcasts
    it and the estates are never shuffled.
    """
    places = postal_area.select(
        F.rtrim("postcode").alias("_pc"), F.col("place_name")
    ).groupBy("_pc").agg(F.max("place_name").alias("place_name"))
    est = estate.filter(F.col("tenant_id") == F.lit(tenant))
    joined = est.join(places, F.rtrim(est["postcode"]) == places["_pc"], "left")
    return joined.select("estate_id", "estate_name", "internal_no", "postcode", "place_name")


def person_view(
    person: DataFrame, person_role: DataFrame, company: DataFrame, tenant: int = MAIN_TENANT
) -> DataFrame:
    """One tenant's persons with role text and company name, text right-trimmed.

    ``role_id`` is the matched role's id written as text, so it is null when the person has no
    role or an unknown one.
    """
    p = person.filter(F.col("tenant_id") == F.lit(tenant)).alias("p")
    r = person_role.select(F.col("role_id").alias("_rid"), "role_text").alias("r")
    c = company.select(F.col("company_id").alias("_cid"), "company_name").alias("c")
    joined = p.join(r, F.col("p.role_id") == F.col("r._rid"), "left").join(
        c, F.col("p.company_id") == F.col("c._cid"), "left"
    )
    return joined.select(
        F.col("p.person_id").alias("person_id"),
        F.rtrim("p.first_name").alias("first_name"),
        F.rtrim("p.last_name").alias("last_name"),
        F.rtrim("p.title").alias("title"),
        F.col("r._rid").cast("string").alias("role_id"),
        F.rtrim("r.role_text").alias("role_text"),
        F.rtrim("c.company_name").alias("company_name"),
    )


__all__ = ["BUILDING_COLUMNS", "MAIN_TENANT", "building_view", "person_view", "property_view", "text_key"]
