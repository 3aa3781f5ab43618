"""The current season and its predecessor, as Spark columns.

The season lives in the one-row ``company`` table. Reports read it through a
scalar subquery, so the whole report stays one lazy plan: the value is
fetched once per query, pushed into the Parquet scans of ``leads`` as a
runtime filter (and used for partition pruning when leads are partitioned
by season), and the query fails with ``SCALAR_SUBQUERY_TOO_MANY_ROWS`` if
the table holds two or more rows. No row, or a NULL value, makes every
season comparison NULL, so the reports come out empty.

Jobs that must validate the season before writing anything read it eagerly
with ``CrmTables.season`` and build a ``Season`` from the literal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEASON_COLUMN = "crm_user_authorized_season"


class AmbiguousSeason(ValueError):
    """The settings table holds more than one row."""


def rounded_season(col: Column) -> Column:
    """Round half away from zero, then cast to INT (a plain cast would truncate)."""
    return F.round(col).cast("int")


@dataclass(frozen=True)
class Season:
    """The current season ``S`` and the previous season ``S - 1`` as columns."""

    current: Column
    prev: Column

    @classmethod
    def of(cls, value: int | None) -> Season:
        """A fixed season (``None`` gives empty reports)."""
        prev = None if value is None else value - 1
        return cls(F.lit(value).cast("int"), F.lit(prev).cast("int"))

    @classmethod
    def from_company(cls, company: DataFrame) -> Season:
        """The season read lazily from ``company`` through scalar subqueries.

        Each bound is its own subquery, so that both reach Parquet scans as
        pushed comparisons (arithmetic on a subquery would not).
        """
        season = rounded_season(F.col(SEASON_COLUMN))
        return cls(
            company.select(season).scalar(),
            company.select((season - F.lit(1)).cast("int")).scalar(),
        )


def season_setting(company: DataFrame) -> DataFrame:
    """One row (season, prev_season) when the setting is usable, else no row.

    Two or more company rows fail the query at execution time.
    """
    agg = company.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(rounded_season(F.col(SEASON_COLUMN))).alias("season"),
    )
    usable = F.when(
        F.col("rows") > 1, F.raise_error(F.lit("company holds more than one settings row"))
    ).otherwise((F.col("rows") == 1) & F.col("season").isNotNull())
    return agg.where(usable).select(
        F.col("season").cast("int").alias("season"),
        (F.col("season") - 1).cast("int").alias("prev_season"),
    )
