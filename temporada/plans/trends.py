"""Reports for planning a season: competitors, students reached, pace and cross-selling.

Leads, adoptions and enrollment rows are reduced to schools first, with partial
aggregates before each shuffle. Regions, seasons, competitors and categories
are rolled up from one row per school, however many leads it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temporada.functions.season import Season
from temporada.operators.evidence import (
    flag_leads,
    own_evidence_leads,
    own_lead_categories,
)
from temporada.operators.profiles import partner_regions
from temporada.sources.tables import CrmTables

MONTHS = range(1, 13)


def _school_ids(t: CrmTables) -> DataFrame:
    return t.partners.select(F.col("id").alias("partner_id"))


def _dated_leads(t: CrmTables) -> DataFrame:
    """(id, partner_id, season) of the leads of any season that name a school."""
    leads = t.leads.select("id", "partner_id", "season")
    return leads.where(F.col("partner_id").isNotNull() & F.col("season").isNotNull())


def _adopting_seasons(t: CrmTables) -> DataFrame:
    """(partner_id, adopting): the seasons in which a school adopted own products."""
    own = flag_leads(_dated_leads(t), own_evidence_leads(t), "has_own").where("has_own")
    return own.groupBy("partner_id").agg(F.collect_set("season").alias("adopting"))


def _adopted_in(season: Column) -> Column:
    return F.coalesce(F.array_contains("adopting", season), F.lit(False))


def competitor_name(name: Column) -> Column:
    """A competitor's name without case, outer spaces and a final "s.a."; NULL if nothing is left."""
    plain = F.regexp_replace(F.trim(F.lower(name)), r" +s\.a\.\z", "")
    return F.nullif(plain, F.lit(""))


def competitor_displacement(t: CrmTables) -> DataFrame:
    """Per season and competitor: schools where it was seen, and what became of own products there.

    ``with_own`` counts the schools that adopted own products in that season,
    ``displaced`` those that did so only in the season before.
    """
    named = t.competitor_adoptions.where(F.col("lead_id").isNotNull()).select(
        "lead_id", competitor_name(F.col("competitor")).alias("competitor")
    )
    seen = (
        named.distinct()
        .join(_dated_leads(t).withColumnRenamed("id", "lead_id"), "lead_id")
        .select("partner_id", "season", "competitor")
        .distinct()
        .join(_school_ids(t), "partner_id", "left_semi")
        .join(_adopting_seasons(t), "partner_id", "left")
    )
    now, before = _adopted_in(F.col("season")), _adopted_in(F.col("season") - 1)
    return seen.groupBy("season", "competitor").agg(
        F.count(F.lit(1)).alias("schools"),
        F.count_if(now).alias("with_own"),
        F.count_if(before & ~now).alias("displaced"),
    )


def student_reach_by_region(t: CrmTables) -> DataFrame:
    """Per region and season: schools and students, and how many of them own products reach.

    Repeated enrollment rows count once, and a school's students count once
    however many leads it has.
    """
    regions = t.small(t.geo.select(F.col("id").alias("_gid"), F.col("name").alias("_name")), "geo")
    rows = t.enrollment.select("partner_id", "region", "year", "number_of_students")
    rows = rows.where(F.col("year").isNotNull()).distinct()
    per_school = (
        rows.join(regions, rows["region"] == regions["_gid"])
        .groupBy("partner_id", F.col("_name").alias("region"), F.col("year").alias("season"))
        .agg(F.sum("number_of_students").alias("_students"))
        .join(_school_ids(t), "partner_id", "left_semi")
        .join(_adopting_seasons(t), "partner_id", "left")
        .withColumn("_adopted", _adopted_in(F.col("season")))
    )
    out = per_school.groupBy("region", "season").agg(
        F.count(F.lit(1)).alias("schools"),
        F.sum("_students").alias("students"),
        F.count_if("_adopted").alias("schools_adopted"),
        F.sum(F.when(F.col("_adopted"), F.col("_students"))).alias("students_adopted"),
    )
    reached = F.coalesce("students_adopted", F.lit(0))
    return out.withColumn("share", F.try_divide(reached.cast("double"), F.col("students")))


def season_pace_by_region(t: CrmTables, season: Season) -> DataFrame:
    """Per region and month of the sales year: leads and schools so far in S and in S-1.

    The sales year of a season runs from August to July (UTC). Earlier leads
    count from its first month on; later and undated ones count in no month.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("create_date") / 86400).cast("int"))
    month = (F.year(day) - F.col("season") + 1) * 12 + F.month(day) - 7
    leads = t.leads.where(F.col("season").isin(season.current, season.prev)).select(
        "partner_id", (F.col("season") == season.current).alias("_cur"), month.alias("_month")
    )
    so_far = lambda m, of_season: F.count_if(of_season & (F.col("_month") <= m))
    per_school = leads.groupBy("partner_id").agg(
        *[so_far(m, F.col("_cur")).alias(f"_cur{m}") for m in MONTHS],
        *[so_far(m, ~F.col("_cur")).alias(f"_prev{m}") for m in MONTHS],
    )
    months = [
        F.struct(F.lit(m).alias("month"), F.col(f"_cur{m}").alias("_now"), F.col(f"_prev{m}").alias("_before"))
        for m in MONTHS
    ]
    rows = per_school.join(partner_regions(t), "partner_id").select("region", F.inline(F.array(*months)))
    return rows.groupBy("region", "month").agg(
        F.sum("_now").alias("leads_current"),
        F.count_if(F.col("_now") > 0).alias("schools_current"),
        F.sum("_before").alias("leads_prev"),
        F.count_if(F.col("_before") > 0).alias("schools_prev"),
    )


def category_cross_sell(t: CrmTables, season: Season) -> DataFrame:
    """Per adopting school: the categories it lacks, ranked by how likely similar schools adopt them.

    The score of a category is the largest share, over the categories the
    school has, of their adopters that adopted it too. ``because_of`` is the
    category that gives it. The categories of a school, and so their pairs,
    are bounded by the categories table.
    """
    leads = t.leads.where(F.col("season") == season.current).select(F.col("id").alias("lead_id"), "partner_id")
    schools = (
        own_lead_categories(t)
        .join(leads, "lead_id")
        .select("partner_id", F.inline("adopted"))
        .where(F.col("category").isNotNull())
        .groupBy("partner_id")
        .agg(F.collect_set("category").alias("_has"))
        .join(_school_ids(t), "partner_id", "left_semi")
    )
    pairs = schools.select("_has", F.explode("_has").alias("because_of")).select("because_of", F.explode("_has").alias("category"))
    both = pairs.groupBy("because_of", "category").agg(F.count(F.lit(1)).alias("_both"))
    alone = both.where(F.col("because_of") == F.col("category")).select("because_of", F.col("_both").alias("_all"))
    shares = both.join(alone, "because_of").select("because_of", "category", (F.col("_both") / F.col("_all")).alias("_share"))
    best = (
        schools.select("partner_id", "_has", F.explode("_has").alias("because_of"))
        .join(shares, "because_of")
        .where(~F.array_contains("_has", F.col("category")))
        .groupBy("partner_id", "category")
        .agg(F.min(F.struct((-F.col("_share")).alias("less"), "because_of")).alias("_best"))
    )
    out = best.select("partner_id", "category", (-F.col("_best.less")).alias("score"), "_best.because_of")
    order = Window.partitionBy("partner_id").orderBy(F.desc("score"), "category")
    return out.withColumn("rank", F.row_number().over(order))


def adoption_value_summary(t: CrmTables) -> DataFrame:
    """What adopted own products are worth at list price, per season and in total, by region and by category.

    ``level`` names the columns that a row is grouped by. Repeated adoption
    rows count once. Rows are first added up per school and category, so the
    four levels are made from far fewer rows, and schools are counted without
    a distinct count: one category of each school and season stands for it.
    """
    named = t.products.select(F.col("id").alias("cali_product_id"), "categ_id", "list_price")
    names = t.small(t.categories.select(F.col("id").alias("categ_id"), F.col("name").alias("category")), "categories")
    products = t.small(named.join(names, "categ_id", "left").drop("categ_id"), "products", "categories")
    sold = t.own_adoptions.distinct().join(products, "cali_product_id")
    per_lead = sold.groupBy("lead_id", "category").agg(
        F.sum("quantity").alias("quantity"), F.sum(F.col("quantity") * F.col("list_price")).alias("value")
    )
    leads = t.leads.where(F.col("season").isNotNull()).select(F.col("id").alias("lead_id"), "season", "partner_id")
    per_school = per_lead.join(leads, "lead_id").groupBy("season", "partner_id", "category").agg(
        F.sum("quantity").alias("quantity"), F.sum("value").alias("value")
    )
    turn = F.row_number().over(Window.partitionBy("season", "partner_id").orderBy("category"))
    rows = per_school.withColumn("_one", (turn == 1).cast("long")).join(partner_regions(t), "partner_id")
    by_region, by_category = F.grouping("region") == 0, F.grouping("category") == 0
    level = F.when(by_region & by_category, "region_category").when(by_region, "region").when(by_category, "category")
    season, region, category = F.col("season"), F.col("region"), F.col("category")
    levels = [[season, region, category], [season, region], [season, category], [season]]
    return rows.groupingSets(levels, season, region, category).agg(
        F.coalesce(level, F.lit("season")).alias("level"),
        F.when(by_category, F.count(F.lit(1))).otherwise(F.sum("_one")).alias("schools"),
        F.sum("quantity").alias("quantity"),
        F.sum("value").alias("value"),
    ).select("level", "season", "region", "category", "schools", "quantity", "value")
