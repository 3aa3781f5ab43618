"""Category-level adoption reports: the school x category grid, its snapshot and
the category status transitions.

The grid pairs every school-season of the two-season window with every
category that some lead adopted this season. The active categories form one
small array value (a scalar subquery, bounded by the categories table) that
is exploded on each school row: no join and no shuffle build the grid. Each
school row already carries the set of category names it adopted in each
season (``school_window_categories``), so every grid cell's flags are array
lookups on the same row.

A NULL category name is active when adopted, but it equals nothing, itself
included: its cells never count as adoption, and its current-season and
previous-season cells never match each other, so a school present in both
seasons contributes two rows for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporada.functions.filters import Filter
from temporada.functions.season import Season
from temporada.functions.status import adoption_status, transition_label
from temporada.operators.evidence import (
    active_categories,
    active_in,
    as_list,
    own_lead_categories,
    school_evidence,
    school_window_categories,
    window_leads,
)
from temporada.operators.profiles import partner_profile
from temporada.sources.tables import CrmTables

_CUR, _PREV, _BOTH = 1, 2, 3


def _adopted(cats: str) -> Column:
    return F.coalesce(F.array_contains(F.col(cats), F.col("category")), F.lit(False))


def _status(cats: str, comp: str) -> Column:
    adopt = _adopted(cats)
    return adoption_status(adopt | F.col(comp), adopt)


def _with_active(df: DataFrame, active: Column) -> DataFrame:
    """One row per row of ``df`` and active category (column ``category``)."""
    return df.select("*", F.inline(active))


def _school_categories(
    t: CrmTables, season: Season, filters: Sequence[Filter] | None
) -> DataFrame:
    """School rows (existing schools with a lead in S or S-1) with their profile,
    one per active category."""
    evidence = school_evidence(t, season, filters)
    wide = school_window_categories(evidence).join(partner_profile(t), "partner_id")
    return _with_active(wide, as_list(active_in(evidence)))


def category_grid(
    t: CrmTables, season: Season, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """(partner_id, season, category) for every school-season x active category."""
    ids = t.partners.select(F.col("id").alias("partner_id"))
    seasons = (
        window_leads(t, season)
        .select("partner_id", "season")
        .distinct()
        .join(ids, "partner_id", "left_semi")
    )
    return _with_active(seasons, as_list(active_categories(t, season, filters))).select(
        "partner_id", F.col("season").cast("int").alias("season"), "category"
    )


def category_season_snapshot(
    t: CrmTables, season: Season, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """Both adoption flags per school, season of the window and active category."""
    rows = _school_categories(t, season, filters)
    sides = F.array_compact(
        F.array(
            F.when(
                F.col("in_cur"),
                F.struct(
                    season.current.alias("season"),
                    _adopted("cats_cur").alias("_adopt"),
                    F.col("comp_cur").alias("_comp"),
                ),
            ),
            F.when(
                F.col("in_prev"),
                F.struct(
                    season.prev.alias("season"),
                    _adopted("cats_prev").alias("_adopt"),
                    F.col("comp_prev").alias("_comp"),
                ),
            ),
        )
    )
    return rows.select("name", "region", "category", "partner_id", F.inline(sides)).select(
        "name",
        "region",
        "category",
        "partner_id",
        F.col("season").cast("int").alias("season"),
        F.col("_adopt").cast("int").alias("tiene_adoption"),
        (F.col("_adopt") | F.col("_comp")).cast("int").alias("tiene_info"),
    )


def _matched(t: CrmTables, season: Season, filters: Sequence[Filter] | None) -> DataFrame:
    """Grid rows split into comparison rows with ``has_cur`` / ``has_prev`` sides.

    A named category gives one row per school (both seasons matched on the
    school and the name); the NULL category gives one unmatched row per
    season the school is present in.
    """
    rows = _school_categories(t, season, filters)
    slots = F.when(
        F.col("category").isNull(),
        F.array_compact(
            F.array(
                F.when(F.col("in_cur"), F.lit(_CUR)), F.when(F.col("in_prev"), F.lit(_PREV))
            )
        ),
    ).otherwise(F.array(F.lit(_BOTH)))
    rows = rows.select("*", F.explode(slots).alias("_slot"))
    return rows.select(
        "*",
        (F.col("in_cur") & F.col("_slot").isin(_CUR, _BOTH)).alias("has_cur"),
        (F.col("in_prev") & F.col("_slot").isin(_PREV, _BOTH)).alias("has_prev"),
    ).select(
        "*",
        F.when(F.col("has_cur"), _status("cats_cur", "comp_cur")).alias("status_current"),
        F.when(F.col("has_prev"), _status("cats_prev", "comp_prev")).alias("status_prev"),
    )


def compare_seasons_by_category(
    t: CrmTables, season: Season, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """Per school and active category, the status in S beside the status in S-1."""
    rows = _matched(t, season, filters)
    return rows.select(
        F.when(F.col("has_cur"), F.col("partner_id")).alias("cur_partner_id"),
        F.when(F.col("has_cur"), F.col("category")).alias("cur_category"),
        F.when(F.col("has_prev"), F.col("partner_id")).alias("prev_partner_id"),
        F.when(F.col("has_prev"), F.col("category")).alias("prev_category"),
        "status_current",
        "status_prev",
    )


def category_status_transitions(
    t: CrmTables,
    season: Season,
    filters: Sequence[Filter] | None = None,
    keep_lapsed_identity: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """One row per school and active category: statuses in S and S-1 and the change label.

    Name, region, category and id come from the current season; rows with no
    current side show them NULL unless ``keep_lapsed_identity``. Sorted by
    name, then category, NULLs last.
    """
    rows = _matched(t, season, filters)

    def identity(col: str) -> Column:
        if keep_lapsed_identity:
            return F.col(col).alias(col)
        return F.when(F.col("has_cur"), F.col(col)).alias(col)

    out = rows.select(
        identity("name"),
        identity("region"),
        identity("category"),
        identity("partner_id"),
        "status_current",
        "status_prev",
        transition_label(F.col("status_prev"), F.col("status_current"), "category").alias(
            "status_change"
        ),
        F.xxhash64("partner_id", "category", "_slot").alias("_tie"),
    )
    if ordered:
        # Ties (equal names, and the NULL identity of every lapsed row) are
        # spread over the range partitions by a hash of school and category.
        out = out.orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("category"), "_tie")
    return out.drop("_tie")


def category_adoption_flag(
    t: CrmTables, season: Season, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """(lead_id, category, has_own) for every window lead of an existing school and
    every active category."""
    ids = t.partners.select(F.col("id").alias("partner_id"))
    leads = window_leads(t, season).join(ids, "partner_id", "left_semi")
    marked = own_lead_categories(t, filters).select(F.col("lead_id").alias("_key"), "adopted")
    rows = leads.join(marked, leads["id"] == marked["_key"], "left")
    rows = _with_active(rows, as_list(active_categories(t, season, filters)))
    return rows.select(
        F.col("id").alias("lead_id"),
        "category",
        F.coalesce(F.array_contains(F.col("adopted.category"), F.col("category")), F.lit(False))
        .cast("int")
        .alias("has_own"),
    )

