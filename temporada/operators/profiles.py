"""School attributes shown beside every school-level figure.

The attributes come from reference tables (geo, users) broadcast into the
scan of ``partners`` after a size check, so attaching them costs no shuffle
and a seller or commune holding many schools causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temporada.functions.seller import seller_name
from temporada.operators.hierarchy import ancestor_names
from temporada.sources.tables import CrmTables


def partner_regions(t: CrmTables, hops: int = 2) -> DataFrame:
    """(partner_id, region): the geo name exactly ``hops`` links above the school's place."""
    regions = t.small(ancestor_names(t.geo, hops), "geo")
    partners = t.partners.select(F.col("id").alias("partner_id"), "state_id")
    return partners.join(regions, partners["state_id"] == regions["geo_id"], "left").select(
        "partner_id", F.col("ancestor_name").alias("region")
    )


def partner_profile(t: CrmTables) -> DataFrame:
    """One row per school: partner_id, name, region, adm_dep, user_found, name_saler."""
    regions = t.small(ancestor_names(t.geo, 2), "geo")
    users = t.small(
        t.users.select(F.col("id").alias("_uid"), F.col("login").alias("_login")), "users"
    )
    p = t.partners.select(
        F.col("id").alias("partner_id"),
        F.col("display_name").alias("name"),
        "state_id",
        "user_id",
        F.col("administrative_dependency").alias("adm_dep"),
    )
    return (
        p.join(regions, p["state_id"] == regions["geo_id"], "left")
        .join(users, p["user_id"] == users["_uid"], "left")
        .select(
            "partner_id",
            "name",
            F.col("ancestor_name").alias("region"),
            "adm_dep",
            F.col("_uid").isNotNull().alias("user_found"),
            seller_name(F.col("_login")).alias("name_saler"),
        )
    )
