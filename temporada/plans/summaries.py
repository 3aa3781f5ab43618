"""Roll-ups of the adoption reports and adoption volume counts.

Every summary aggregates with partial (map-side) aggregation, so a dominant
seller, region, product or school is reduced per map task before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporada.functions.season import Season
from temporada.functions.status import adoption_status, transition_label
from temporada.operators.evidence import (
    lead_evidence,
    product_categories,
    school_window_flags,
)
from temporada.operators.profiles import partner_regions
from temporada.plans.categories import compare_seasons_by_category
from temporada.plans.schools import seller_status_transitions
from temporada.sources.tables import CrmTables


def _status_counts() -> list[Column]:
    status = F.col("status_current")
    return [
        F.count(F.lit(1)).alias("schools"),
        F.count(F.when(status == 1, 1)).alias("adopted"),
        F.count(F.when(status == 2, 1)).alias("not_adopted"),
        F.count(F.when(status == 3, 1)).alias("no_info"),
    ]


def transition_label_counts(t: CrmTables, season: Season) -> DataFrame:
    """Schools per (previous, current) status pair of the seller transition report."""
    report = seller_status_transitions(t, season, ordered=False)
    return report.groupBy("status_prev", "status_current", "status_change").agg(
        F.count(F.lit(1)).alias("schools")
    )


def seller_transition_counts(t: CrmTables, season: Season) -> DataFrame:
    """Schools per seller name and status change (schools lost since last season,
    which carry no seller, are left out)."""
    report = seller_status_transitions(t, season, ordered=False)
    return (
        report.where(F.col("partner_id").isNotNull())
        .groupBy("name_saler", "status_change")
        .agg(F.count(F.lit(1)).alias("schools"))
    )


def seller_status_summary(t: CrmTables, season: Season) -> DataFrame:
    """Per seller name: schools by current-season status."""
    report = seller_status_transitions(t, season, ordered=False)
    return (
        report.where(F.col("status_current").isNotNull())
        .groupBy("name_saler")
        .agg(*_status_counts())
    )


def dependency_status_summary(t: CrmTables, season: Season) -> DataFrame:
    """Per administrative dependency: schools by current-season status.

    Spellings that differ by case or outer blanks are one dependency; a NULL
    or blank one is a group of its own, with a NULL name.
    """
    report = seller_status_transitions(t, season, ordered=False)
    name = F.nullif(F.trim(F.lower("adm_dep")), F.lit(""))
    return (
        report.where(F.col("status_current").isNotNull())
        .groupBy(name.alias("adm_dep"))
        .agg(*_status_counts())
    )


def transition_labels(t: CrmTables) -> DataFrame:
    """The change label of every pair of statuses, in both report variants.

    The statuses are NULL, 1, 2, 3 and every stage id, so pairs that no
    report produces show their fallback label too.
    """
    known = t.stages.select(F.col("id").alias("status")).where(F.col("status").isNotNull())
    three = known.sparkSession.range(1, 4).select(F.col("id").alias("status"))
    one = known.unionAll(three).distinct().agg(F.sort_array(F.collect_list("status")).alias("known"))
    statuses = F.concat(F.array(F.lit(None).cast("bigint")), F.col("known"))
    pairs = one.select(F.explode(statuses).alias("status_prev"), "known").select(
        "status_prev", F.explode(statuses).alias("status_current")
    )
    labels = [
        F.struct(
            F.lit(v).alias("variant"),
            transition_label(F.col("status_prev"), F.col("status_current"), v).alias("status_change"),
        )
        for v in ("seller", "category")
    ]
    rows = pairs.select("status_prev", "status_current", F.explode(F.array(*labels)).alias("label"))
    return rows.select("label.variant", "status_prev", "status_current", "label.status_change")


def region_status_summary(t: CrmTables, season: Season) -> DataFrame:
    """Per region: schools by current-season status."""
    report = seller_status_transitions(t, season, ordered=False)
    return (
        report.where(F.col("status_current").isNotNull())
        .groupBy("region")
        .agg(*_status_counts())
    )


def category_transition_counts(t: CrmTables, season: Season) -> DataFrame:
    """Per category and status pair, the number of schools; a school lost since
    last season counts under its previous category."""
    rows = compare_seasons_by_category(t, season)
    category = F.when(F.col("cur_partner_id").isNotNull(), F.col("cur_category")).otherwise(
        F.col("prev_category")
    )
    return (
        rows.groupBy(category.alias("category"), "status_prev", "status_current")
        .agg(F.count(F.lit(1)).alias("schools"))
        .select(
            "category",
            "status_prev",
            "status_current",
            transition_label(F.col("status_prev"), F.col("status_current"), "category").alias(
                "status_change"
            ),
            "schools",
        )
    )


def competitor_presence_by_region(t: CrmTables, season: Season) -> DataFrame:
    """Per region and season of the window: schools with leads, with competitor
    information and with own adoption."""
    flags = school_window_flags(t, season).join(partner_regions(t), "partner_id")
    sides = F.array_compact(
        F.array(
            F.when(
                F.col("in_cur"),
                F.struct(
                    season.current.alias("season"),
                    F.col("comp_cur").alias("_comp"),
                    F.col("adopt_cur").alias("_own"),
                ),
            ),
            F.when(
                F.col("in_prev"),
                F.struct(
                    season.prev.alias("season"),
                    F.col("comp_prev").alias("_comp"),
                    F.col("adopt_prev").alias("_own"),
                ),
            ),
        )
    )
    return (
        flags.select("region", F.inline(sides))
        .groupBy("region", F.col("season").cast("int").alias("season"))
        .agg(
            F.count(F.lit(1)).alias("schools"),
            F.count(F.when(F.col("_comp"), 1)).alias("with_competitor"),
            F.count(F.when(F.col("_own"), 1)).alias("with_own"),
        )
    )


def adoption_transition_history(t: CrmTables) -> DataFrame:
    """For every season s with some school-season, each school seen in s or s-1:
    its status in both and the seller-variant change label.

    Each school-season contributes to its own season (as current) and to the
    next one (as previous); one aggregation keyed by (school, season) pairs
    them, with no self-join.
    """
    leads = t.leads.where(F.col("season").isNotNull() & F.col("partner_id").isNotNull()).select(
        "id", "partner_id", "season"
    )
    ids = t.partners.select(F.col("id").alias("partner_id"))
    per_season = (
        lead_evidence(t, leads)
        .groupBy("partner_id", "season")
        .agg(
            F.bool_or("has_own").alias("_adopt"),
            F.bool_or(F.col("has_own") | F.col("has_comp")).alias("_info"),
        )
        .join(ids, "partner_id", "left_semi")
        .select("partner_id", "season", adoption_status(F.col("_info"), F.col("_adopt")).alias("_st"))
    )
    contributions = per_season.select(
        "partner_id",
        F.inline(
            F.array(
                F.struct(
                    F.col("season").alias("season"),
                    F.col("_st").alias("_cur"),
                    F.lit(None).cast("int").alias("_prev"),
                ),
                F.struct(
                    (F.col("season") + 1).alias("season"),
                    F.lit(None).cast("int").alias("_cur"),
                    F.col("_st").alias("_prev"),
                ),
            )
        ),
    )
    paired = contributions.groupBy("partner_id", "season").agg(
        F.max("_cur").alias("status_current"), F.max("_prev").alias("status_prev")
    )
    # The seasons that have a school-season, as one small array value (one
    # entry per season in the data), so keeping them needs no join keyed by
    # season, which would gather each season's rows into one task.
    present = per_season.select(F.collect_set("season")).scalar()
    return paired.where(F.array_contains(present, F.col("season"))).select(
        F.col("season").cast("int").alias("season"),
        "partner_id",
        "status_current",
        "status_prev",
        transition_label(F.col("status_prev"), F.col("status_current"), "seller").alias(
            "status_change"
        ),
    )


#: Adoption rows that a task groups by lead.
TASK_ROWS = 500_000


def _dealt_by_lead(t: CrmTables, own: DataFrame) -> DataFrame:
    """``own``, rows of the own adoptions, dealt out by lead to as many tasks as the table needs.

    Spark chooses the tasks of a shuffle by its compressed bytes. Ids compress
    so well that a task would need gigabytes to sort and group its rows. Small
    tables are left to Spark, which spreads them over all cores.
    """
    tasks = t.own_adoptions.count() // TASK_ROWS + 1
    return own.repartition(tasks, "lead_id") if tasks > t.spark.sparkContext.defaultParallelism else own


def category_adoption_counts(t: CrmTables) -> DataFrame:
    """Per category name and season: schools, leads and own adoption rows.

    Adoptions meet their lead first. Grouping them by lead and category then
    needs no further shuffle, and neither leads nor schools need a
    count-distinct.
    """
    pc = t.small(
        product_categories(t).where(F.col("category").isNotNull()), "products", "categories"
    )
    own = t.own_adoptions.select("lead_id", "cali_product_id").where(F.col("lead_id").isNotNull())
    leads = t.leads.where(F.col("season").isNotNull() & F.col("partner_id").isNotNull()).select(
        F.col("id").alias("lead_id"), "partner_id", "season"
    )
    named = own.join(pc, own["cali_product_id"] == pc["product_id"]).select("lead_id", "category")
    per_lead = (
        _dealt_by_lead(t, named)
        .join(leads, "lead_id")
        .groupBy("lead_id", "category", "season", "partner_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_school = (
        per_lead.groupBy("category", "season", "partner_id")
        .agg(F.count(F.lit(1)).alias("_leads"), F.sum("_rows").alias("_rows"))
    )
    ids = t.partners.select(F.col("id").alias("partner_id"))
    return (
        per_school.join(ids, "partner_id", "left_semi")
        .groupBy("category", "season")
        .agg(
            F.count(F.lit(1)).alias("schools"),
            F.sum("_leads").cast("bigint").alias("leads"),
            F.sum("_rows").cast("bigint").alias("row_count"),
        )
    )


def product_adoption_counts(t: CrmTables) -> DataFrame:
    """Per adopted product (NULL and unknown ids kept) and season: adoption rows,
    leads, schools and total quantity.

    A flagship product holding a large share of the rows is spread over
    (product, season, school) groups before its final, partial-aggregated
    roll-up.
    """
    own = t.own_adoptions.where(F.col("lead_id").isNotNull())
    leads = t.leads.where(F.col("season").isNotNull()).select(
        F.col("id").alias("lead_id"), "partner_id", "season"
    )
    per_lead = (
        _dealt_by_lead(t, own)
        .join(leads, "lead_id")
        .groupBy("lead_id", "cali_product_id", "season", "partner_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("quantity").alias("_qty"))
    )
    per_school = (
        per_lead.groupBy("cali_product_id", "season", "partner_id")
        .agg(
            F.count(F.lit(1)).alias("_leads"),
            F.sum("_rows").alias("_rows"),
            F.sum("_qty").alias("_qty"),
        )
    )
    return per_school.groupBy("cali_product_id", "season").agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.sum("_leads").cast("bigint").alias("leads"),
        F.count("partner_id").alias("schools"),
        F.sum("_qty").cast("bigint").alias("quantity"),
    )
