"""Data-quality counts: rows that silently drop out of the reports.

Each table is scanned once. Reference tables are broadcast for the lookups;
the checks against fact tables (lead -> school, adoption -> lead) first
reduce the scanned rows per key with partial aggregation, so a dominant
school or lead costs one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporada.sources.tables import CrmTables

CHECKS: tuple[str, ...] = (
    "leads_null_partner",
    "leads_unknown_partner",
    "leads_null_season",
    "leads_unknown_stage",
    "partners_unknown_state",
    "partners_unknown_user",
    "own_unknown_lead",
    "own_unknown_product",
    "products_unknown_category",
    "competitor_null_lead",
    "enrollment_unknown_region",
    "own_repeated_rows",
)


def _ids(df: DataFrame, alias: str) -> DataFrame:
    return df.select(F.col("id").alias(alias))


def _n(cond: Column, weight: Column | None = None) -> Column:
    return F.coalesce(F.sum(F.when(cond, weight if weight is not None else F.lit(1))), F.lit(0))


def _lead_checks(t: CrmTables) -> DataFrame:
    stages = t.small(_ids(t.stages, "_sid"), "stages")
    leads = t.leads.select("partner_id", "season", "stage_id")
    per_school = (
        leads.join(stages, leads["stage_id"] == stages["_sid"], "left")
        .groupBy("partner_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count(F.when(F.col("season").isNull(), 1)).alias("_null_season"),
            F.count(F.when(F.col("_sid").isNull(), 1)).alias("_unknown_stage"),
        )
    )
    partners = _ids(t.partners, "_pid")
    found = per_school.join(partners, per_school["partner_id"] == partners["_pid"], "left")
    rows = F.col("_rows")
    return found.agg(
        _n(F.col("partner_id").isNull(), rows).alias("leads_null_partner"),
        _n(F.col("partner_id").isNotNull() & F.col("_pid").isNull(), rows).alias(
            "leads_unknown_partner"
        ),
        F.coalesce(F.sum("_null_season"), F.lit(0)).alias("leads_null_season"),
        F.coalesce(F.sum("_unknown_stage"), F.lit(0)).alias("leads_unknown_stage"),
    )


def _partner_checks(t: CrmTables) -> DataFrame:
    geo = t.small(_ids(t.geo, "_gid"), "geo")
    users = t.small(_ids(t.users, "_uid"), "users")
    p = t.partners.select("state_id", "user_id")
    joined = p.join(geo, p["state_id"] == geo["_gid"], "left").join(
        users, p["user_id"] == users["_uid"], "left"
    )
    return joined.agg(
        _n(F.col("state_id").isNotNull() & F.col("_gid").isNull()).alias("partners_unknown_state"),
        _n(F.col("user_id").isNotNull() & F.col("_uid").isNull()).alias("partners_unknown_user"),
    )


def _own_checks(t: CrmTables) -> DataFrame:
    products = t.small(_ids(t.products, "_prod"), "products")
    own = t.own_adoptions.select("lead_id", "cali_product_id", "quantity")
    distinct_rows = (
        own.join(products, own["cali_product_id"] == products["_prod"], "left")
        .groupBy("lead_id", "cali_product_id", "quantity", F.col("_prod").isNull().alias("_np"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_lead = distinct_rows.groupBy("lead_id").agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
        F.sum(F.when(F.col("_np"), F.col("_copies")).otherwise(0)).alias("_unknown_product"),
    )
    leads = _ids(t.leads, "_lid")
    found = per_lead.join(leads, per_lead["lead_id"] == leads["_lid"], "left")
    return found.agg(
        _n(F.col("_lid").isNull(), F.col("_rows")).alias("own_unknown_lead"),
        F.coalesce(F.sum("_unknown_product"), F.lit(0)).alias("own_unknown_product"),
        F.coalesce(F.sum("_repeats"), F.lit(0)).alias("own_repeated_rows"),
    )


def _product_checks(t: CrmTables) -> DataFrame:
    cats = t.small(_ids(t.categories, "_cid"), "categories")
    p = t.products.select("categ_id")
    return p.join(cats, p["categ_id"] == cats["_cid"], "left").agg(
        _n(F.col("_cid").isNull()).alias("products_unknown_category")
    )


def _competitor_checks(t: CrmTables) -> DataFrame:
    return t.competitor_adoptions.agg(_n(F.col("lead_id").isNull()).alias("competitor_null_lead"))


def _enrollment_checks(t: CrmTables) -> DataFrame:
    geo = t.small(_ids(t.geo, "_gid"), "geo")
    e = t.enrollment.select("region")
    return e.join(geo, e["region"] == geo["_gid"], "left").agg(
        _n(F.col("_gid").isNull()).alias("enrollment_unknown_region")
    )


def reference_integrity_counts(t: CrmTables) -> DataFrame:
    """(check_name, row_count) for all twelve checks, zeros included."""
    parts = [
        _lead_checks(t),
        _partner_checks(t),
        _own_checks(t),
        _product_checks(t),
        _competitor_checks(t),
        _enrollment_checks(t),
    ]
    rows = []
    for part in parts:
        rows.append(
            part.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(c).alias("check_name"),
                                F.col(c).cast("bigint").alias("row_count"),
                            )
                            for c in part.columns
                        ]
                    )
                )
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
