"""How many students schools have: the size known at the time of a lead, and numbers that break with a school's trend.

A school's sizes are one short list, one entry for each year. Leads look up
the list of their school, so no lead is paired with all years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporada.sources.tables import CrmTables

#: Years that a trend needs.
TREND_YEARS = 5
#: Three standard deviations of normal noise, in median absolute deviations.
FAR = 4.4478


def yearly_sizes(t: CrmTables) -> DataFrame:
    """(partner_id, sizes): the students of each school by year, the oldest first, as array<struct<year, students>>.

    Rows that are equal in all columns count once; rows without a school, a
    year or a number of students are left out.
    """
    rows = t.enrollment.distinct().where(F.col("partner_id").isNotNull() & F.col("year").isNotNull() & F.col("number_of_students").isNotNull())
    years = rows.groupBy("partner_id", "year").agg(F.sum("number_of_students").alias("students"))
    return years.groupBy("partner_id").agg(F.sort_array(F.collect_list(F.struct("year", "students"))).alias("sizes"))


def lead_enrollment_asof(t: CrmTables) -> DataFrame:
    """Every lead with the size its school was last known to have by the lead's season.

    Returns lead_id, partner_id, season, enrollment_year and students; the
    last two are NULL if no year up to the season is known.
    """
    sizes = yearly_sizes(t).withColumnRenamed("partner_id", "_school")
    leads = t.leads.select(F.col("id").alias("lead_id"), "partner_id", "season")
    last = F.try_element_at(F.filter("sizes", lambda s: s["year"] <= F.col("season")), F.lit(-1))
    found = leads.join(sizes, leads["partner_id"] == sizes["_school"], "left").withColumn("last", last)
    return found.select("lead_id", "partner_id", "season", F.col("last.year").alias("enrollment_year"), F.col("last.students").alias("students"))


def median(values: Column) -> Column:
    """The median of an array of doubles; the mean of the middle two if their number is even."""
    middle = lambda v: (F.get(v, F.floor((F.size(v) - 1) / 2).cast("int")) + F.get(v, F.floor(F.size(v) / 2).cast("int"))) / 2
    # as an element of an array, the values are sorted once
    return F.get(F.transform(F.array(F.sort_array(values)), middle), F.lit(0))


def enrollment_outliers(t: CrmTables) -> DataFrame:
    """Every yearly size of schools with at least five, with the size expected by the school's own trend.

    The trend is the median change a year over all pairs of years (Theil-Sen),
    which a few wrong numbers do not move. ``outlier`` marks sizes that are
    much farther from it than the school's sizes usually are.
    """
    rows = yearly_sizes(t).where(F.size("sizes") >= TREND_YEARS)
    slope = lambda a, b: (b["students"] - a["students"]) / (b["year"] - a["year"])
    slopes = F.flatten(F.transform("sizes", lambda a: F.transform(F.filter("sizes", lambda b: b["year"] > a["year"]), lambda b: slope(a, b))))
    rows = rows.withColumn("slope", median(slopes))
    rows = rows.withColumn("level", median(F.transform("sizes", lambda s: s["students"] - F.col("slope") * s["year"])))
    away = lambda s: F.abs(s["students"] - (F.col("level") + F.col("slope") * s["year"]))
    rows = rows.withColumn("usual", median(F.transform("sizes", away)))
    years = rows.select("partner_id", "slope", "level", "usual", F.inline("sizes"))
    expected = F.col("level") + F.col("slope") * F.col("year")
    apart = F.abs(F.col("students") - expected)
    return years.select("partner_id", "year", "students", expected.alias("expected"), ((apart > 0.01) & (apart > FAR * F.col("usual"))).alias("outlier"))
