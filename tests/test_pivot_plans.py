"""What travels between tasks when attribute values are joined, pivoted and compared."""

from __future__ import annotations

import re

import pytest

from regflow.plans import register


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _shuffles(frame) -> list[str]:
    """The keys of each shuffle in the plan."""
    return [re.sub(r"#\d+L?", "#", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\), ENSURE", _plan(frame))]


@pytest.mark.parametrize("query, keys", [(register.pivot_building_attributes, 4), (register.pivot_by_field_id, 6)])
def test_values_travel_to_their_pivot_group_once(spark, smallest_dir, query, keys):
    by_group = [k for k in _shuffles(query(spark, smallest_dir)) if k.count("#") >= keys and "asset_id" not in k]
    assert len(by_group) == 1


def test_assets_of_a_group_are_found_without_sorting_all_values(spark, smallest_dir):
    aggregates = re.findall(r"SortAggregate\(key=\[(.*?)\]", _plan(register.collapsed_pivot_groups(spark, smallest_dir)))
    assert not [keys for keys in aggregates if "asset_id" in keys]


def test_only_codes_travel_to_the_assets(spark, smallest_dir):
    """Long notes are judged where they are read; without broadcasts, each join shuffles its rows."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(register.field_quality_report(spark, smallest_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"Exchange hashpartitioning\([^\n]*asset_id[^\n]*\n[^\n]*Project [^\n]* AS _fits", plan)
