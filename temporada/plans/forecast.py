"""Forecasting which schools adopt own products next season.

A logistic regression learns from earlier seasons what a school's last three
seasons say about the next one: whether it was visited, how many leads it had
and whether it adopted. Recent seasons weigh more. A forecast for a season
learns only from the seasons before it, so the current season can test it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from temporada.functions.season import Season
from temporada.plans.leads import flag_rollup
from temporada.sources.checkpoints import checkpointed
from temporada.sources.tables import CrmTables

#: Seasons of history that the forecast looks at.
LOOK_BACK = 3
#: A season weighs so much of what the next one does.
FADING = 0.7
#: Pulls small influences to zero, so that few schools can't mislead.
PENALTY = 0.002
FEATURES = [f"{name}_{back}" for back in range(1, LOOK_BACK + 1) for name in ("leads", "adopted")]


def school_histories(t: CrmTables, season: Season) -> DataFrame:
    """(partner_id, season, the FEATURES, adopted) for each season, up to the next one, that follows a season with a lead.

    ``leads_k`` is the logarithm of one more than the leads k seasons earlier,
    ``adopted_k`` whether the school adopted then. ``adopted`` is whether it
    did in the season itself; for the next season it means nothing.
    """
    seen = flag_rollup(t).where(F.col("season") <= season.current)
    entry = F.struct("season", F.struct("leads", F.col("tiene_adoption").alias("adopted")))
    # a school has one entry for each season, however many leads it has
    known = seen.groupBy("partner_id").agg(F.map_from_entries(F.collect_list(entry)).alias("by_season"))
    following = F.transform(F.map_keys("by_season"), lambda y: y + 1)
    rows = known.select("partner_id", "by_season", F.explode(following).alias("season"))
    at = lambda back, name: F.coalesce(F.try_element_at("by_season", F.col("season") - back)[name], F.lit(0))
    features = [c for k in range(1, LOOK_BACK + 1) for c in (F.log1p(at(k, "leads")).alias(f"leads_{k}"), at(k, "adopted").cast("double").alias(f"adopted_{k}"))]
    return rows.select("partner_id", "season", *features, at(0, "adopted").alias("adopted"))


def _forecast(histories: DataFrame, season: int) -> DataFrame:
    """(partner_id, season, probability) for one season, learned from those before it."""
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(histories)
    weight = F.pow(F.lit(FADING), F.lit(season - 1) - F.col("season"))
    past = table.where(F.col("season") < season).withColumn("weight", weight)
    now = table.where(F.col("season") == season)
    probability = F.lit(0.5)
    if not past.isEmpty():
        model = LogisticRegression(labelCol="adopted", weightCol="weight", regParam=PENALTY, maxIter=25, family="binomial").fit(past)
        now, probability = model.transform(now), F.get(vector_to_array("probability"), F.lit(1))
    return now.select("partner_id", F.col("season").cast("int").alias("season"), probability.alias("probability"))


def adoption_renewal_forecast(t: CrmTables, season: int | None, histories: DataFrame | None = None) -> DataFrame:
    """(partner_id, season, probability): how likely each school adopts in the current season, and in the next.

    Schools with a lead in the season before are forecast. Without any earlier
    season to learn from, the probability is one half. ``histories`` is the
    result of ``school_histories`` where the caller has it already.
    """
    if histories is None:
        histories = checkpointed(school_histories(t, Season.of(season)))
    if season is None:
        return histories.select("partner_id", F.col("season").cast("int").alias("season"), F.lit(0.5).alias("probability"))
    return _forecast(histories, season).unionAll(_forecast(histories, season + 1))


def forecast_test(t: CrmTables, season: int | None) -> DataFrame:
    """How the forecast for the current season compares with what happened, in one row.

    ``error`` is the mean squared error, ``plain_error`` that of giving every
    school the share of schools that adopted the season before.
    ``ranked_right`` is the share of pairs of an adopter and another school in
    which the adopter had the higher probability, ties counting half.
    """
    histories = checkpointed(school_histories(t, Season.of(season)))
    plain = histories.where(F.col("season") == F.lit(season).cast("int") - 1).agg(F.avg("adopted").alias("plain"))
    rows = adoption_renewal_forecast(t, season, histories).join(histories.select("partner_id", "season", "adopted"), ["partner_id", "season"])
    # a thousandth apart is as good as equal, so at most a thousand groups remain
    rows = rows.where(F.col("season") == F.lit(season).cast("int")).groupBy(F.round("probability", 3).alias("p"))
    groups = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("adopted").alias("a"))
    below = F.sum(F.col("n") - F.col("a")).over(Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1))
    groups = groups.withColumn("right", F.col("a") * (F.coalesce(below, F.lit(0)) + (F.col("n") - F.col("a")) / 2))
    error = lambda p: F.sum(F.col("a") * F.pow(1 - F.col(p), F.lit(2)) + (F.col("n") - F.col("a")) * F.pow(F.col(p), F.lit(2))) / F.sum("n")
    pairs = F.sum("a") * (F.sum("n") - F.sum("a"))
    return groups.join(F.broadcast(plain)).agg(
        F.sum("n").alias("schools"), error("p").alias("error"), error("plain").alias("plain_error"), F.try_divide(F.sum("right"), pairs).alias("ranked_right")
    )
