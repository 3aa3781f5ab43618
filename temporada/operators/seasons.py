"""Season slices of the leads table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporada.functions.season import Season


def season_slice(leads: DataFrame, season: Season) -> DataFrame:
    """Leads whose season equals the current season exactly."""
    return leads.where(F.col("season") == season.current)


def season_window(leads: DataFrame, season: Season) -> DataFrame:
    """Leads of the current or the previous season.

    Written as a range so that it reaches the Parquet scan as two pushed
    comparisons (and prunes season partitions).
    """
    return leads.where(F.col("season").between(season.prev, season.current))
