"""Adoption evidence on leads, and its roll-up to schools.

A lead carries *own evidence* when one of its ``own_adoptions`` rows names an
existing product whose existing category has a non-NULL name (passing the
category filters, if any). It carries *competitor evidence* when some
``competitor_adoptions`` row names it, whatever the competitor or category.

Plan shape, chosen for very large fact tables:

* products and categories are reference tables: they are joined into a
  small product -> category-name map and broadcast into the scan of
  ``own_adoptions`` (after a row-count check), so the largest table is
  never shuffled on product and a dominant product causes no skew;
* evidence is reduced to distinct lead ids (or one set of categories per
  lead) with a map-side partial aggregate before it is shuffled, so repeated
  rows and a lead holding a third of all rows cost one row per map task;
* leads are rolled up to schools with season-conditional aggregates keyed by
  ``partner_id`` alone: one shuffle serves both seasons, partial aggregation
  collapses a school with a huge number of leads before the exchange, and
  the later join to ``partners`` sees one row per school (no skewed join
  and no full outer join between the two seasons).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temporada.functions.filters import Filter, category_predicate
from temporada.functions.season import Season
from temporada.operators.seasons import season_window
from temporada.sources.tables import CrmTables


def product_categories(t: CrmTables, filters: Sequence[Filter] | None = None) -> DataFrame:
    """(product_id, category): products whose category exists, with its name (maybe NULL).

    With filters, only names passing them remain (a filter rejects NULL).
    At most one row per product, so it is as small as ``products``.
    """
    cats = t.small(
        t.categories.select(F.col("id").alias("categ_id"), F.col("name").alias("category")),
        "categories",
    )
    pc = (
        t.products.select(F.col("id").alias("product_id"), "categ_id")
        .join(cats, "categ_id")
        .select("product_id", "category")
    )
    if filters:
        pc = pc.where(category_predicate(F.col("category"), filters))
    return pc


def _own_with_category(t: CrmTables, filters: Sequence[Filter] | None) -> DataFrame:
    pc = t.small(product_categories(t, filters), "products", "categories")
    own = t.own_adoptions.select("lead_id", "cali_product_id")
    return own.join(pc, own["cali_product_id"] == pc["product_id"]).select("lead_id", "category")


def own_evidence_leads(t: CrmTables, filters: Sequence[Filter] | None = None) -> DataFrame:
    """Distinct ``lead_id`` of leads with own evidence in a named category passing ``filters``."""
    return (
        _own_with_category(t, filters)
        .where(F.col("category").isNotNull() & F.col("lead_id").isNotNull())
        .select("lead_id")
        .distinct()
    )


def own_lead_categories(t: CrmTables, filters: Sequence[Filter] | None = None) -> DataFrame:
    """(lead_id, adopted): each lead with own adoptions and the set of their categories.

    ``adopted`` is an array<struct<category>>, whose names may be NULL. It is
    bounded by the categories table. The sets are built before the shuffle on
    ``lead_id`` too, so a lead with very many rows costs one row per map task.
    """
    return (
        _own_with_category(t, filters)
        .where(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.collect_set(F.struct("category")).alias("adopted"))
    )


def competitor_leads(t: CrmTables) -> DataFrame:
    """Distinct ``lead_id`` named by a competitor adoption row (NULL ids name nothing)."""
    return (
        t.competitor_adoptions.where(F.col("lead_id").isNotNull()).select("lead_id").distinct()
    )


def flag_leads(leads: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: the lead's ``id`` is among the distinct ``keys.lead_id``.

    A left join to distinct keys never multiplies lead rows.
    """
    marked = keys.select(F.col("lead_id").alias("_key"), F.lit(True).alias("_hit"))
    joined = leads.join(marked, leads["id"] == marked["_key"], "left")
    return joined.select(
        *[leads[c] for c in leads.columns], F.coalesce(F.col("_hit"), F.lit(False)).alias(flag)
    )


def lead_evidence(
    t: CrmTables, leads: DataFrame, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """``leads`` with ``has_own`` and ``has_comp`` booleans."""
    flagged = flag_leads(leads, own_evidence_leads(t, filters), "has_own")
    return flag_leads(flagged, competitor_leads(t), "has_comp")


def window_leads(t: CrmTables, season: Season) -> DataFrame:
    """(id, partner_id, season) of the leads of the current and previous season."""
    return season_window(t.leads, season).select("id", "partner_id", "season")


def _in(season_col: Column, value: Column) -> Column:
    return season_col == value


def school_window_flags(
    t: CrmTables, season: Season, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """One row per ``partner_id`` with a lead in S or S-1 (partner existence not checked).

    Columns: partner_id, then for ``cur`` (S) and ``prev`` (S-1) the booleans
    ``in_*`` (the school has a lead in the season), ``adopt_*`` (some lead of
    the season has own evidence), ``info_*`` (some has own or competitor
    evidence) and ``comp_*`` (some has competitor evidence), plus the lead
    counts ``leads_*``.
    """
    leads = lead_evidence(t, window_leads(t, season), filters).where(
        F.col("partner_id").isNotNull()
    )
    info = F.col("has_own") | F.col("has_comp")
    aggs = []
    for suffix, value in (("cur", season.current), ("prev", season.prev)):
        in_season = _in(F.col("season"), value)
        aggs += [
            F.bool_or(in_season).alias(f"in_{suffix}"),
            F.bool_or(in_season & F.col("has_own")).alias(f"adopt_{suffix}"),
            F.bool_or(in_season & info).alias(f"info_{suffix}"),
            F.bool_or(in_season & F.col("has_comp")).alias(f"comp_{suffix}"),
            F.count(F.when(in_season, 1)).alias(f"leads_{suffix}"),
        ]
    return leads.groupBy("partner_id").agg(*aggs)


#: Stands for the school of leads without one. Schools have positive ids.
NO_SCHOOL = -(1 << 63)


def school_evidence(
    t: CrmTables, season: Season, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """(partner_id, seen): what the leads of S and S-1 say about each school, in one set.

    An element of ``seen`` tells whether the lead is of S (``is_cur``), whether
    a competitor row names it (``has_comp``) and one adopted category
    (``adopted``, a struct<category>, or NULL without own adoptions). The set
    is bounded by the categories table, whatever the number of leads.

    The school columns and the active categories of a report both come from
    this one set. Spark therefore finds the same shuffle below both and runs
    it once. Leads without a school count for the active categories, so they
    are kept, under NO_SCHOOL.
    """
    leads = flag_leads(window_leads(t, season), competitor_leads(t), "has_comp")
    own = own_lead_categories(t, filters)
    rows = leads.join(own, leads["id"] == own["lead_id"], "left").select(
        F.coalesce("partner_id", F.lit(NO_SCHOOL)).alias("partner_id"),
        _in(F.col("season"), season.current).alias("is_cur"),
        "has_comp",
        F.explode_outer("adopted").alias("adopted"),
    )
    seen = F.collect_set(F.struct("is_cur", "has_comp", "adopted"))
    return rows.groupBy("partner_id").agg(seen.alias("seen"))


def school_window_categories(evidence: DataFrame) -> DataFrame:
    """Per school of ``school_evidence``: presence, competitor flag and adopted names.

    Columns: partner_id, in_cur, comp_cur, cats_cur, in_prev, comp_prev,
    cats_prev. ``cats_*`` holds the non-NULL category names with own evidence
    on some lead of the school in that season.
    """
    columns = []
    cur = F.filter("seen", lambda s: s["is_cur"])
    prev = F.filter("seen", lambda s: ~s["is_cur"])
    for suffix, of_season in (("cur", cur), ("prev", prev)):
        names = F.transform(of_season, lambda s: s["adopted"]["category"])
        columns += [
            (F.size(of_season) > 0).alias(f"in_{suffix}"),
            F.exists(of_season, lambda s: s["has_comp"]).alias(f"comp_{suffix}"),
            F.array_compact(names).alias(f"cats_{suffix}"),
        ]
    return evidence.select("partner_id", *columns)


def active_categories(
    t: CrmTables, season: Season, filters: Sequence[Filter] | None = None
) -> DataFrame:
    """Distinct category names adopted on some lead of season S (one NULL name at most).

    Names are compared exactly; two ids with one name give one row. A NULL
    name is kept unless an IN or LIKE filter applies.
    """
    cur = t.leads.where(F.col("season") == season.current).select(F.col("id").alias("lead_id"))
    own = own_lead_categories(t, filters).join(cur, "lead_id", "left_semi")
    return own.select(F.inline("adopted")).distinct()


def active_in(evidence: DataFrame) -> DataFrame:
    """The active categories, taken from the ``school_evidence`` of a report."""
    adopted = F.filter("seen", lambda s: s["is_cur"] & s["adopted"].isNotNull())
    return evidence.select(F.inline(F.transform(adopted, lambda s: s["adopted"]))).distinct()


def as_list(names: DataFrame) -> Column:
    """Active categories as one array<struct<category>> value (a scalar subquery).

    Its length is bounded by the categories reference table, so it can be
    attached to every school row and exploded without any join.
    """
    return names.select(
        F.coalesce(
            F.sort_array(F.collect_list(F.struct(F.col("category").alias("category")))),
            F.array().cast("array<struct<category:string>>"),
        )
    ).scalar()
