"""Reading the register and landing tables.

Each table is one Parquet dataset named after the table inside a base folder. Reads are lazy and
column-pruned by Catalyst, so a job that needs two columns of a table scans only those two.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

REGISTER_TABLES = (
    "estate",
    "postal_area",
    "building",
    "asset",
    "asset_type",
    "asset_field",
    "field_value",
    "choice_value",
    "person",
    "person_role",
    "company",
)

# Dimension tables whose size does not grow with the register; the jobs broadcast them.
DIMENSION_TABLES = ("postal_area", "asset_type", "asset_field", "choice_value", "person_role")


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` below ``base_dir`` (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily read one table."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Register:
    """The register tables of one base folder, read on first use."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in REGISTER_TABLES or name == "landing":
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def files(self) -> frozenset[tuple[str, int, int]]:
        """Path, size and time of change of the files that hold the register. Only folders are listed."""
        jvm_path, conf = self.spark._jvm.org.apache.hadoop.fs.Path, self.spark._jsc.hadoopConfiguration()
        found = set()
        for name in REGISTER_TABLES:
            folder = jvm_path(table_path(self.base_dir, name))
            listed = folder.getFileSystem(conf).listFiles(folder, True)
            while listed.hasNext():
                file = listed.next()
                found.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
        return frozenset(found)


def landing_channel(landing: DataFrame, *channels: str) -> DataFrame:
    """Rows of the landing table received on the given channels.

    The predicate is a plain ``IN`` on a stored column, so it reaches the Parquet scan as a
    pushed filter.
    """
    return landing.filter(landing["channel"].isin(list(channels)))
