"""Refreshing the four dashboard reports as catalog tables.

The season is read once, eagerly, before anything is written: two settings
rows fail the job with every earlier report table left in place, and no
usable season writes all four reports empty. All four reports are computed
before the first table is replaced, so a report that fails leaves the earlier
tables as they were. The tables are written unsorted; ordering is applied when a report
is read for display.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporada.functions.filters import Filter
from temporada.functions.season import Season
from temporada.operators.evidence import school_window_flags
from temporada.plans.categories import category_status_transitions
from temporada.plans.funnel import region_stage_funnel
from temporada.plans.schools import partner_season_roster, seller_status_transitions
from temporada.sources.catalog import replace_table
from temporada.sources.checkpoints import checkpointed
from temporada.sources.tables import CrmTables

REPORTS: tuple[str, ...] = (
    "region_stage_funnel",
    "partner_season_roster",
    "seller_status_transitions",
    "category_status_transitions",
)


def build_reports(
    t: CrmTables, season: Season, filters: Sequence[Filter] | None = None
) -> dict[str, DataFrame]:
    """The four dashboard reports for ``season`` (the funnel takes no filter).

    The two school reports share one computation of the school flags.
    """
    flags = checkpointed(school_window_flags(t, season, filters))
    return {
        "region_stage_funnel": region_stage_funnel(t, season),
        "partner_season_roster": partner_season_roster(t, season, flags=flags),
        "seller_status_transitions": seller_status_transitions(t, season, ordered=False, flags=flags),
        "category_status_transitions": category_status_transitions(
            t, season, filters, ordered=False
        ),
    }


def dashboard_refresh(
    spark: SparkSession,
    t: CrmTables,
    database: str = "crm_dashboard",
    filters: Sequence[Filter] | None = None,
) -> DataFrame:
    """Write the four reports into ``database`` and return (report, row_count)."""
    season = t.season()
    reports = {name: checkpointed(df) for name, df in build_reports(t, season, filters).items()}
    counts = []
    for name in REPORTS:
        table = replace_table(reports[name], database, name)
        counts.append(
            spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("report"), "row_count"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
