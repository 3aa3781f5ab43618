"""Lead-level views and per-school activity counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporada.functions.season import Season
from temporada.functions.seller import seller_name
from temporada.operators.evidence import (
    flag_leads,
    lead_evidence,
    own_evidence_leads,
    window_leads,
)
from temporada.operators.profiles import partner_profile
from temporada.operators.seasons import season_slice, season_window
from temporada.plans.funnel import TRACKED_STAGES
from temporada.sources.schemas import SCHEMAS
from temporada.sources.tables import CrmTables

LEAD_COLUMNS = [f.name for f in SCHEMAS["leads"].fields]


def current_season_leads(t: CrmTables, season: Season) -> DataFrame:
    """Every lead of the current season, all columns unchanged."""
    return season_slice(t.leads, season).select(*LEAD_COLUMNS)


def window_season_leads(t: CrmTables, season: Season) -> DataFrame:
    """Every lead of the current or previous season, all columns unchanged."""
    return season_window(t.leads, season).select(*LEAD_COLUMNS)


def tracked_stage_leads(t: CrmTables, stages: Sequence[int] = TRACKED_STAGES) -> DataFrame:
    """Leads of any season sitting in one of the tracked stages."""
    return t.leads.where(F.col("stage_id").isin(list(stages))).select(
        "id", "partner_id", "season", "stage_id"
    )


def school_season_lead_counts(t: CrmTables, season: Season) -> DataFrame:
    """Leads per existing school and season of the window, with the school's
    name, region and dependency."""
    leads = window_leads(t, season).where(F.col("partner_id").isNotNull())
    per_school = leads.groupBy("partner_id").agg(
        F.count(F.when(F.col("season") == season.current, 1)).alias("_cur"),
        F.count(F.when(F.col("season") == season.prev, 1)).alias("_prev"),
    )
    seasons = F.array_compact(
        F.array(
            F.when(
                F.col("_cur") > 0,
                F.struct(season.current.alias("season"), F.col("_cur").alias("leads")),
            ),
            F.when(
                F.col("_prev") > 0,
                F.struct(season.prev.alias("season"), F.col("_prev").alias("leads")),
            ),
        )
    )
    profile = partner_profile(t).select("partner_id", "name", "region", "adm_dep")
    return (
        per_school.join(profile, "partner_id")
        .select("name", "region", "partner_id", "adm_dep", F.inline(seasons))
        .select(
            "name",
            "region",
            "partner_id",
            "adm_dep",
            F.col("season").cast("int").alias("season"),
            F.col("leads").cast("bigint").alias("leads"),
        )
    )


def own_adoption_flag(t: CrmTables, season: Season, filters=None) -> DataFrame:
    """(lead_id, has_own) for every lead of the window; its school need not exist."""
    leads = window_leads(t, season).select("id")
    return flag_leads(leads, own_evidence_leads(t, filters), "_own").select(
        F.col("id").alias("lead_id"), F.col("_own").cast("int").alias("has_own")
    )


def any_evidence_flag(t: CrmTables, season: Season) -> DataFrame:
    """(lead_id, has_info): the window lead has own or competitor evidence."""
    leads = lead_evidence(t, window_leads(t, season).select("id"))
    return leads.select(
        F.col("id").alias("lead_id"),
        (F.col("has_own") | F.col("has_comp")).cast("int").alias("has_info"),
    )


def flag_rollup(t: CrmTables) -> DataFrame:
    """Per existing school and season (all non-NULL seasons): lead count and flags."""
    leads = t.leads.where(F.col("season").isNotNull() & F.col("partner_id").isNotNull()).select(
        "id", "partner_id", "season"
    )
    flagged = lead_evidence(t, leads)
    per_season = flagged.groupBy("partner_id", "season").agg(
        F.count(F.lit(1)).alias("leads"),
        F.bool_or("has_own").cast("int").alias("tiene_adoption"),
        F.bool_or(F.col("has_own") | F.col("has_comp")).cast("int").alias("tiene_info"),
    )
    ids = t.partners.select(F.col("id").alias("partner_id"))
    return per_season.join(ids, "partner_id", "left_semi")


def seller_portfolio(t: CrmTables, season: Season) -> DataFrame:
    """Per seller account: assigned schools and their leads in S and in S-1.

    Counts go by the school's seller, not the lead's own user. Accounts
    without schools give zeros.
    """
    leads = window_leads(t, season).where(F.col("partner_id").isNotNull())
    per_school = leads.groupBy("partner_id").agg(
        F.count(F.when(F.col("season") == season.current, 1)).alias("_cur"),
        F.count(F.when(F.col("season") == season.prev, 1)).alias("_prev"),
    )
    schools = t.partners.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("partner_id"), "user_id"
    )
    per_seller = (
        schools.join(per_school, "partner_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_schools"),
            F.sum(F.coalesce("_cur", F.lit(0))).alias("_lcur"),
            F.sum(F.coalesce("_prev", F.lit(0))).alias("_lprev"),
        )
    )
    users = t.users.select(F.col("id").alias("user_id"), "login")
    return users.join(per_seller, "user_id", "left").select(
        "user_id",
        seller_name(F.col("login")).alias("name_saler"),
        F.coalesce("_schools", F.lit(0)).cast("bigint").alias("schools"),
        F.coalesce("_lcur", F.lit(0)).cast("bigint").alias("leads_current"),
        F.coalesce("_lprev", F.lit(0)).cast("bigint").alias("leads_prev"),
    )


__all__ = [
    "any_evidence_flag",
    "current_season_leads",
    "flag_rollup",
    "own_adoption_flag",
    "school_season_lead_counts",
    "seller_portfolio",
    "tracked_stage_leads",
    "window_season_leads",
]
