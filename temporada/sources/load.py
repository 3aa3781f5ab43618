"""Loading a raw CRM export into typed catalog tables.

Each table is read with its stored schema and checked against the declared
one: a missing column or a column of another type fails the load rather
than being coerced. Rows are written as delivered (repeats, NULLs, dangling
references and odd text included). Leads are partitioned by season, so
season filters in the reports prune whole partitions; NULL seasons land in
their own partition. Writing a table replaces the earlier version of it,
so a rerun over the same input gives the same tables and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporada.sources.catalog import replace_table
from temporada.sources.schemas import TABLE_NAMES
from temporada.sources.tables import read_table

PARTITION_COLUMNS: dict[str, tuple[str, ...]] = {"leads": ("season",)}


def load_crm_tables(
    spark: SparkSession, folder: str, database: str = "crm", suffix: str = ".parquet"
) -> DataFrame:
    """Write every table of ``<folder>/<table><suffix>`` into ``database``.

    Returns (table_name, row_count) of the written tables. All inputs are
    read and checked before anything is written.
    """
    frames = {n: read_table(spark, f"{folder.rstrip('/')}/{n}{suffix}", n) for n in TABLE_NAMES}
    counts = []
    for name, df in frames.items():
        table = replace_table(df, database, name, PARTITION_COLUMNS.get(name, ()))
        counts.append(
            spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
