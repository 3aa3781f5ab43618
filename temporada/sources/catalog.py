"""Replacing catalog tables, across sessions.

A session catalog kept in memory forgets its tables when the session ends,
while their folders stay in the warehouse. Writing a managed table again
would then fail because its folder already exists. Tables are therefore
written as external tables at the database's own location
(``<database location>/<table>``): overwriting one replaces its files
whether or not the current session knows the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create ``database`` if needed and return its location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def replace_table(
    df: DataFrame,
    database: str,
    name: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as table ``database.name``, replacing an earlier version."""
    location = ensure_database(df.sparkSession, database)
    writer = df.write.mode("overwrite").format(fmt).option("path", f"{location}/{name}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    table = f"`{database}`.`{name}`"
    writer.saveAsTable(table)
    return table
