"""School-level adoption reports: the season snapshot, the seller roster and
the seller status transitions.

All of them start from ``school_window_flags`` (one row per school with both
seasons' flags) joined once to the school profile. The season-over-season
comparison is therefore a projection of that row, not a full outer join of
two season slices: a school seen only last season is simply a row whose
current-season flags are absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporada.functions.filters import Filter
from temporada.functions.season import Season
from temporada.functions.status import adoption_status, transition_label
from temporada.operators.evidence import school_window_flags
from temporada.operators.profiles import partner_profile
from temporada.sources.tables import CrmTables


def _existing(t: CrmTables, flags: DataFrame) -> DataFrame:
    ids = t.partners.select(F.col("id").alias("partner_id"))
    return flags.join(ids, "partner_id", "left_semi")


def _per_season(flags: DataFrame, season: Season) -> DataFrame:
    """One row per school and season in which it has a lead."""
    seasons = F.array_compact(
        F.array(
            F.when(
                F.col("in_cur"),
                F.struct(
                    season.current.alias("season"),
                    F.col("adopt_cur").alias("_adopt"),
                    F.col("info_cur").alias("_info"),
                ),
            ),
            F.when(
                F.col("in_prev"),
                F.struct(
                    season.prev.alias("season"),
                    F.col("adopt_prev").alias("_adopt"),
                    F.col("info_prev").alias("_info"),
                ),
            ),
        )
    )
    others = [c for c in flags.columns if not c.endswith(("_cur", "_prev"))]
    return flags.select(*others, F.inline(seasons)).select(
        *others,
        F.col("season").cast("int").alias("season"),
        F.col("_adopt").cast("int").alias("tiene_adoption"),
        F.col("_info").cast("int").alias("tiene_info"),
    )


def school_season_status(
    t: CrmTables, season: Season, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """partner_id, season, tiene_adoption, tiene_info, status for every existing
    school with a lead in S or S-1."""
    rows = _per_season(_existing(t, school_window_flags(t, season, filters)), season)
    return rows.select(
        "partner_id",
        "season",
        "tiene_adoption",
        "tiene_info",
        adoption_status(F.col("tiene_info"), F.col("tiene_adoption")).alias("status"),
    )


def partner_season_snapshot(
    t: CrmTables,
    season: Season,
    filters: Sequence[Filter] | None = None,
    require_user: bool = False,
    flags: DataFrame | None = None,
) -> DataFrame:
    """One row per school and season (S, S-1) with region, seller and both flags.

    ``filters`` restrict which categories count as own adoption; they never
    remove rows. ``require_user`` keeps only schools whose seller account
    exists (the seller roster). ``flags`` is the result of
    ``school_window_flags`` where the caller has it already.
    """
    profile = partner_profile(t)
    if require_user:
        profile = profile.where(F.col("user_found"))
    flags = (flags or school_window_flags(t, season, filters)).join(profile, "partner_id")
    return _per_season(flags, season).select(
        "name",
        "region",
        "partner_id",
        "adm_dep",
        "season",
        "name_saler",
        "tiene_adoption",
        "tiene_info",
    )


def partner_season_roster(
    t: CrmTables,
    season: Season,
    filters: Sequence[Filter] | None = None,
    flags: DataFrame | None = None,
) -> DataFrame:
    """The snapshot restricted to schools whose seller account exists."""
    return partner_season_snapshot(t, season, filters, require_user=True, flags=flags)


def _statuses(flags: DataFrame) -> list:
    return [
        F.when(F.col("in_cur"), adoption_status(F.col("info_cur"), F.col("adopt_cur"))).alias(
            "status_current"
        ),
        F.when(F.col("in_prev"), adoption_status(F.col("info_prev"), F.col("adopt_prev"))).alias(
            "status_prev"
        ),
    ]


def compare_seasons(t: CrmTables, season: Season) -> DataFrame:
    """Each school's status in S beside its status in S-1, matched on the school.

    cur_partner_id / status_current come from the S side and prev_partner_id /
    status_prev from the S-1 side, NULL where that side has no row.
    """
    flags = _existing(t, school_window_flags(t, season))
    return flags.select(
        F.when(F.col("in_cur"), F.col("partner_id")).alias("cur_partner_id"),
        F.when(F.col("in_prev"), F.col("partner_id")).alias("prev_partner_id"),
        *_statuses(flags),
    )


def seller_status_transitions(
    t: CrmTables,
    season: Season,
    filters: Sequence[Filter] | None = None,
    keep_lapsed_identity: bool = False,
    ordered: bool = True,
    flags: DataFrame | None = None,
) -> DataFrame:
    """One row per school with a lead in S or S-1: statuses in both and the change label.

    Name, region, seller, id and dependency come from the current season;
    a school without a lead this season shows them all NULL unless
    ``keep_lapsed_identity``. Sorted by name, NULLs last, unless ``ordered``
    is false (for aggregations on top of the report). ``flags`` is the result
    of ``school_window_flags`` where the caller has it already.
    """
    flags = (flags or school_window_flags(t, season, filters)).join(partner_profile(t), "partner_id")

    def identity(col: str):
        if keep_lapsed_identity:
            return F.col(col)
        return F.when(F.col("in_cur"), F.col(col)).alias(col)

    columns = [
        identity("name").alias("name"),
        identity("region").alias("region"),
        identity("name_saler").alias("name_saler"),
        identity("partner_id").alias("partner_id"),
        identity("adm_dep").alias("adm_dep"),
        *_statuses(flags),
    ]
    out = flags.select(*columns, F.xxhash64("partner_id").alias("_tie")).withColumn(
        "status_change", transition_label(F.col("status_prev"), F.col("status_current"), "seller")
    )
    if ordered:
        # Ties (equal names, and the NULL names of every lapsed school) are
        # spread over the range partitions by a hash of the school id.
        out = out.orderBy(F.asc_nulls_last("name"), "_tie")
    return out.drop("_tie")
