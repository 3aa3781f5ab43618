"""Cleaning a CRM export before reports read it.

Leads that no report can use go to a quarantine with the reason. Opportunities
that were logged twice become one, under the lowest id, and the adoption
tables follow: what was recorded on a merged lead moves to the kept one. The
reports give the same rows from the clean tables as from the original ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporada.sources.catalog import replace_table
from temporada.sources.checkpoints import checkpointed
from temporada.sources.tables import CrmTables

#: Leads that are equal in all of these are one opportunity; two missing stages are equal.
SAME = ("partner_id", "season", "stage_id", "create_date")


def lead_outcomes(t: CrmTables) -> DataFrame:
    """(lead_id, outcome, reason, kept_lead_id) for every lead.

    ``rejected`` leads name no existing school (reason ``partner``) or no
    season (reason ``season``). Of leads that are one opportunity, the lowest
    id is ``kept`` and the others are ``merged`` into it. A lead without a
    date is never merged.
    """
    schools = t.partners.select(F.col("id").alias("school"))
    leads = t.leads.select("id", *SAME).join(schools, F.col("partner_id") == F.col("school"), "left")
    reason = F.when(F.col("school").isNull(), "partner").when(F.col("season").isNull(), "season")
    leads = leads.select("id", *SAME, reason.alias("reason"))
    # only opportunities logged more than once are looked up again, one row each, however many leads they have
    again = leads.where(F.col("reason").isNull() & F.col("create_date").isNotNull()).groupBy(*SAME)
    again = again.agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = again.select(*[F.col(c).alias(f"_{c}") for c in SAME], "first")
    equal = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) if c == "stage_id" else F.col(c) == F.col(f"_{c}") for c in SAME])
    found = leads.join(again, equal & F.col("reason").isNull(), "left")
    kept = F.when(F.col("reason").isNull(), F.coalesce("first", "id"))
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(kept == F.col("id"), "kept").otherwise("merged")
    return found.select(F.col("id").alias("lead_id"), outcome.alias("outcome"), "reason", kept.alias("kept_lead_id"))


def with_kept_leads(evidence: DataFrame, merged: DataFrame) -> DataFrame:
    """``evidence`` (lead_id and other columns) with the ids of ``merged`` leads replaced by the kept ones; no row is lost or repeated."""
    moved = merged.select(F.col("lead_id").alias("_merged"), F.col("kept_lead_id").alias("_kept"))
    rows = evidence.join(moved, evidence["lead_id"] == moved["_merged"], "left")
    return rows.select(F.coalesce("_kept", "lead_id").alias("lead_id"), *[c for c in evidence.columns if c != "lead_id"])


def clean_export(t: CrmTables, database: str) -> DataFrame:
    """Write the clean tables into ``database`` and return ``lead_outcomes``.

    The tables are ``leads`` (the kept rows, unchanged), ``quarantine`` (the
    rejected rows with their reason), ``own_adoptions`` and
    ``competitor_adoptions``.
    """
    outcomes = checkpointed(lead_outcomes(t))
    of = lambda outcome: outcomes.where(F.col("outcome") == outcome)
    kept, rejected = of("kept").select("lead_id"), of("rejected").select("lead_id", "reason")
    replace_table(t.leads.join(kept, t.leads["id"] == kept["lead_id"], "left_semi"), database, "leads")
    replace_table(t.leads.join(rejected, t.leads["id"] == rejected["lead_id"]).drop("lead_id"), database, "quarantine")
    for name in ("own_adoptions", "competitor_adoptions"):
        replace_table(with_kept_leads(t.table(name), of("merged")), database, name)
    return outcomes
