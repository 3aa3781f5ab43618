"""Lookups over the reference tables and the school and seller directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporada.functions.filters import Filter, category_predicate, filter_in, filter_like
from temporada.functions.seller import login_is_usable, seller_name
from temporada.operators.evidence import product_categories
from temporada.operators.hierarchy import root_ancestors
from temporada.operators.profiles import partner_regions
from temporada.sources.tables import CrmTables


def categories_in(t: CrmTables, values: Sequence[str]) -> DataFrame:
    """Categories whose name equals one of ``values`` exactly."""
    return t.categories.where(filter_in(F.col("name"), values)).select("id", "name")


def categories_like(t: CrmTables, pattern: str) -> DataFrame:
    """Categories whose whole name matches the case-sensitive LIKE ``pattern``."""
    return t.categories.where(filter_like(F.col("name"), pattern)).select("id", "name")


def categories_passing(t: CrmTables, filters: Sequence[Filter] | None) -> DataFrame:
    """Categories passing every IN and LIKE filter (all of them when there is none)."""
    return t.categories.where(category_predicate(F.col("name"), filters)).select("id", "name")


def seller_names(t: CrmTables) -> DataFrame:
    """(user_id, login, name_saler) for every account."""
    return t.users.select(
        F.col("id").alias("user_id"), "login", seller_name(F.col("login")).alias("name_saler")
    )


def login_blank_check(t: CrmTables) -> DataFrame:
    """Per account: login NULL, login exactly empty, login usable for a seller name."""
    login = F.col("login")
    return t.users.select(
        F.col("id").alias("user_id"),
        login.isNull().alias("is_null"),
        F.coalesce(login == F.lit(""), F.lit(False)).alias("is_empty"),
        login_is_usable(login).alias("usable"),
    )


def schools_by_name(t: CrmTables) -> DataFrame:
    """All schools by display name (binary code-point order), NULL names last."""
    # Schools sharing a name (or having none) are spread over the range
    # partitions by their id.
    return t.partners.select(
        F.col("id").alias("partner_id"), F.col("display_name").alias("name")
    ).orderBy(F.asc_nulls_last("name"), "partner_id")


def users_with_schools(t: CrmTables) -> DataFrame:
    """Every account with each school assigned to it; an account without schools
    appears once with a NULL school.

    The accounts table is small and broadcast into the scan of ``partners``,
    so a seller owning a large share of the schools causes no skew; accounts
    without schools come from an anti join against the distinct seller ids
    (pre-aggregated before their shuffle).
    """
    users = t.users.select(F.col("id").alias("user_id"), "login")
    schools = t.partners.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("id").alias("partner_id")
    )
    matched = schools.join(t.small(users, "users"), "user_id").select(
        "user_id", "login", "partner_id"
    )
    assigned = schools.select("user_id").distinct()
    alone = users.join(assigned, "user_id", "left_anti").select(
        "user_id", "login", F.lit(None).cast("bigint").alias("partner_id")
    )
    return matched.unionByName(alone)


def adoption_category_lookup(t: CrmTables) -> DataFrame:
    """Every own adoption row with its product's category id and name, where found."""
    products = t.small(
        t.products.select(F.col("id").alias("_pid"), F.col("categ_id")), "products"
    )
    cats = t.small(
        t.categories.select(F.col("id").alias("_cid"), F.col("name").alias("category")),
        "categories",
    )
    own = t.own_adoptions.select("lead_id", "cali_product_id")
    return (
        own.join(products, own["cali_product_id"] == products["_pid"], "left")
        .join(cats, F.col("categ_id") == cats["_cid"], "left")
        .select(
            "lead_id",
            "cali_product_id",
            F.col("_pid").isNotNull().alias("product_found"),
            "categ_id",
            "category",
        )
    )


def category_semi_join(t: CrmTables, filters: Sequence[Filter] | None) -> DataFrame:
    """Own adoption rows (repeats kept) whose product's category name is allowed:
    not NULL, passing the filters and held by a category that has a product."""
    pc = product_categories(t, filters).where(F.col("category").isNotNull())
    mapping = t.small(pc, "products", "categories")
    own = t.own_adoptions.select("lead_id", "cali_product_id")
    return own.join(mapping, own["cali_product_id"] == mapping["product_id"]).select("lead_id", "cali_product_id")


def partner_region_lookup(t: CrmTables) -> DataFrame:
    """(partner_id, region): the geo name exactly two links above the school's place."""
    return partner_regions(t, 2)


def geo_root_region(t: CrmTables) -> DataFrame:
    """(id, root_id, depth) for every place, following parent links to the top."""
    return root_ancestors(t.geo)
