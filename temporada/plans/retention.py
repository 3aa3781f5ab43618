"""What schools adopt together, and for how long."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temporada.functions.season import Season
from temporada.plans.leads import flag_rollup
from temporada.sources.checkpoints import checkpointed
from temporada.sources.tables import CrmTables

#: A bundle is in the baskets of at least so many schools, and of at least this share of them.
BUNDLE_SCHOOLS, BUNDLE_SHARE = 5, 0.001


def baskets(t: CrmTables, season: Season) -> DataFrame:
    """(partner_id, items): the own products that each school adopted in the current season."""
    leads = t.leads.where(F.col("season") == season.current).select(F.col("id").alias("lead_id"), "partner_id")
    leads = leads.join(t.partners.select(F.col("id").alias("partner_id")), "partner_id", "left_semi")
    products = t.small(t.products.select(F.col("id").alias("cali_product_id")), "products")
    own = t.own_adoptions.select("lead_id", "cali_product_id").join(products, "cali_product_id", "left_semi").distinct()
    return own.join(leads, "lead_id").groupBy("partner_id").agg(F.collect_set("cali_product_id").alias("items"))


def product_bundles(t: CrmTables, season: Season) -> DataFrame:
    """(products, schools): all sets of three or more own products that enough schools adopt together."""
    rows = checkpointed(baskets(t, season))
    count = rows.count()
    if not count:
        return rows.select(F.col("items").alias("products"), F.lit(0).cast("long").alias("schools"))
    least = max(BUNDLE_SCHOOLS, -(-count // round(1 / BUNDLE_SHARE)))
    # half a school less keeps rounding from raising the limit
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / count)).fit(rows).freqItemsets
    found = found.where((F.size("items") >= 3) & (F.col("freq") >= least))
    return found.select(F.sort_array("items").alias("products"), F.col("freq").alias("schools"))


def adoption_spells(t: CrmTables, season: Season) -> DataFrame:
    """(partner_id, last, seasons): each unbroken run of seasons in which a school adopted, up to the current one."""
    adopted = flag_rollup(t).where((F.col("tiene_adoption") == 1) & (F.col("season") <= season.current))
    turn = F.row_number().over(Window.partitionBy("partner_id").orderBy("season"))  # one row for each season of a school
    runs = adopted.select("partner_id", "season", (F.col("season") - turn).alias("run"))
    return runs.groupBy("partner_id", "run").agg(F.max("season").alias("last"), F.count(F.lit(1)).cast("int").alias("seasons"))


def adoption_survival(t: CrmTables, season: Season) -> DataFrame:
    """How many seasons in a row schools stay adopters, one row per number of seasons.

    ``at_risk`` counts the spells that lasted at least so long. Of those of
    exactly this length, some ``ended`` and some are still ``running``.
    ``survival`` estimates the share of spells that last longer (Kaplan-Meier).
    """
    running = F.col("last") == season.current
    lengths = adoption_spells(t, season).groupBy("seasons").agg(F.count_if(~running).alias("ended"), F.count_if(running).alias("running"))
    longest = lengths.agg(F.max("seasons").alias("longest")).where(F.col("longest").isNotNull())
    every = longest.select(F.explode(F.sequence(F.lit(1), F.col("longest"))).alias("seasons"))
    rows = every.join(lengths, "seasons", "left").na.fill(0, ["ended", "running"])
    # one row for each length in seasons, so the windows are tiny
    longer = Window.orderBy(F.desc("seasons"))
    rows = rows.withColumn("at_risk", F.sum(F.col("ended") + F.col("running")).over(longer))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(Window.orderBy("seasons"))
    return rows.select("seasons", "at_risk", "ended", "running", survival.alias("survival"))
