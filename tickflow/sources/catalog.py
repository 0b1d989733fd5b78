"""Catalog helpers for external Parquet tables. Dropping an external table does not delete its files."""

import hashlib
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickflow.errors import ConfigurationError
from tickflow.functions.days import Day
from tickflow.schemas import DATE_COLUMNS, DATE_PARTS
from tickflow.sources.folders import Folder


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualify_table_name(namespace: str, table: str) -> str:
    """Return the qualified table name, quoted for SQL."""
    return f"{_quote_identifier(namespace)}.{_quote_identifier(table)}"


def derive_namespace(folder: Folder) -> str:
    """Derive a deterministic, location-specific namespace name by hashing the folder's URI."""
    return "ticks_" + hashlib.sha256(folder.uri.encode()).hexdigest()[:12]


def create_namespace(
    spark: SparkSession, namespace: str, folder: Folder | None = None
) -> None:
    """Create a namespace if it does not exist, at `folder` or the catalog's default location.

    Dropping a namespace deletes its folder, so that folder must not contain external table data.
    """
    location_clause = f" LOCATION {_quote_literal(folder.uri)}" if folder else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}{location_clause}"
    )


def create_external_table(
    folder: Folder, name: str, schema: str, by_day: bool = False
) -> bool:
    """Create an external table at `folder`. Return True if created, or False if it already exists there.

    Raise `ConfigurationError` if the table exists at another location, as queries would silently read the wrong data.
    """
    spark = folder.spark
    if spark.catalog.tableExists(name):
        location_row = (
            spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
            .filter(F.col("col_name") == "Location")
            .first()
        )
        if (
            location_row is None
            or Folder(spark, location_row.data_type).uri != folder.uri
        ):
            raise ConfigurationError(f"table {name} exists, but not at {folder.uri}")
        return False
    folder.create()
    column_defs = f"({schema}, {DATE_PARTS})" if by_day else f"({schema})"
    partitioning = f"PARTITIONED BY ({', '.join(DATE_COLUMNS)})" if by_day else ""
    spark.sql(
        f"CREATE TABLE {name} {column_defs} USING parquet {partitioning} LOCATION {_quote_literal(folder.uri)}"
    )
    return True


def register_partitions(spark: SparkSession, name: str, days: Collection[Day]) -> None:
    """Register the partitions for `days` and refresh the table to expose new files, without a directory listing."""
    if days:
        partition_values = (
            ["NULL" if value is None else value for value in day] for day in days
        )
        specs = " ".join(
            "PARTITION (year = {}, month = {}, day = {})".format(*values)
            for values in partition_values
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(name)
