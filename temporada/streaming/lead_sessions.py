"""Sessions in which accounts log leads, kept up to date while leads arrive in deliveries.

A long session with many leads points to a bulk import. Leads arrive as a
Structured Streaming file source, one folder ``delivery=<date>`` after the
other. A lead may be late by a limited time, counted from the newest lead of
all earlier deliveries. Later ones join no session and are kept in a table of
their own. The rule looks at deliveries, not at micro-batches, so the result
doesn't depend on how many files Spark reads at once.

Each micro-batch reduces its leads to one row per account and hour before
anything is sorted, so an account that logs a third of all leads causes no
skew. It joins them to the sessions that are still open, which reach back no
further than leads may be late. Closed sessions are never read again until
the result is asked for.

A step's files go to a new folder and count once the step stands in the log.
A batch that is repeated after a failure finds itself there, or starts over.
"""

from __future__ import annotations

import uuid
from datetime import date
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from temporada.sources.catalog import replace_table
from temporada.sources.schemas import SCHEMAS

#: Leads of one account this many seconds apart, or more, belong to different sessions.
GAP = 3600
#: Seconds by which a lead may be older than the newest one of earlier deliveries.
LATENESS = 90 * 86_400

SESSION = "user_id long, started timestamp, ended timestamp, leads long"
LOG = "epoch long, step string, delivery date, newest long"


def merged(spans: DataFrame, gap: int = GAP) -> DataFrame:
    """Sessions (user_id, started, ended, leads) from spans of the same columns: those less than ``gap`` seconds apart become one."""
    order = Window.partitionBy("user_id").orderBy("started", "ended")
    before = F.max(F.unix_micros("ended")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = (before.isNull() | (F.unix_micros("started") - before >= gap * 1_000_000)).cast("long")
    rows = spans.withColumn("_first", first).withColumn("_session", F.sum("_first").over(order))
    return rows.groupBy("user_id", "_session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("leads").alias("leads")
    ).drop("_session")


def hourly(leads: DataFrame, gap: int = GAP) -> DataFrame:
    """Leads (user_id, create_date) as spans, one for each account and ``gap`` of the clock.

    Leads within one such span are always less than ``gap`` apart.
    """
    slot = F.floor(F.unix_micros("create_date") / (gap * 1_000_000))
    return leads.groupBy("user_id", slot.alias("_slot")).agg(
        F.min("create_date").alias("started"), F.max("create_date").alias("ended"), F.count(F.lit(1)).alias("leads")
    ).drop("_slot")


def horizons(newest: dict[date, int], lateness: int = LATENESS) -> dict[date, int | None]:
    """For each delivery, the oldest creation time (microseconds) that is not too late; None for the first one."""
    order = sorted(newest)
    limits = [n - lateness * 1_000_000 for n in accumulate((newest[d] for d in order), max)]
    return dict(zip(order, [None, *limits]))


def _log(spark: SparkSession, base: str) -> list[Row]:
    """The finished steps in their order, a row for each of their deliveries."""
    try:
        return spark.read.schema(LOG).parquet(f"{base}/log").orderBy("epoch").collect()
    except AnalysisException:  # nothing was written yet
        return []


def _sessions(spark: SparkSession, base: str, steps: list[str], still_open: bool) -> DataFrame:
    if not steps:
        return spark.createDataFrame([], SESSION)
    found = spark.read.schema(f"{SESSION}, open boolean").parquet(*[f"{base}/{s}/sessions" for s in steps])
    return found.where(F.col("open") if still_open else ~F.col("open")).drop("open")


def add_deliveries(batch: DataFrame, epoch: int, base: str, gap: int = GAP, lateness: int = LATENESS) -> None:
    """Take a micro-batch of leads (user_id, create_date, delivery and others) into the sessions under ``base``."""
    spark, log = batch.sparkSession, _log(batch.sparkSession, base)
    if any(r.epoch == epoch for r in log):
        return
    leads = batch.where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull())
    here = leads.groupBy("delivery").agg(F.max(F.unix_micros("create_date")).alias("newest")).collect()  # a row per delivery
    newest: dict[date, int] = {}
    for r in (*log, *here):
        if r.delivery is not None:
            newest[r.delivery] = max(r.newest, newest.get(r.delivery, r.newest))
    limits = horizons(newest, lateness)
    step = uuid.uuid4().hex

    table = spark.createDataFrame([(r.delivery, limits[r.delivery]) for r in here], "delivery date, _limit long")
    dated = leads.join(F.broadcast(table), "delivery")
    late: Column = F.coalesce(F.unix_micros("create_date") < F.col("_limit"), F.lit(False))
    dated.where(late).drop("_limit").write.parquet(f"{base}/{step}/late")

    earlier = _sessions(spark, base, [log[-1].step] if log else [], True)
    sessions = merged(hourly(dated.where(~late), gap).unionByName(earlier), gap)
    # the next leads may still belong to the newest delivery, so its own limit decides what stays open
    limit = limits[max(limits)] if limits else None
    is_open = F.lit(True) if limit is None else F.unix_micros("ended") > limit - gap * 1_000_000
    sessions.withColumn("open", is_open).write.parquet(f"{base}/{step}/sessions")
    done = [(epoch, step, r.delivery, r.newest) for r in here] or [(epoch, step, None, None)]
    spark.createDataFrame(done, LOG).coalesce(1).write.mode("append").parquet(f"{base}/log")


def run_lead_sessions(
    spark: SparkSession, source: str, base: str, database: str, late_table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in the deliveries that are new in ``source`` and return all sessions so far.

    ``source`` holds a folder ``delivery=<date>`` of lead files for each
    delivery; they must arrive in the order of their dates. State is kept
    under ``base``, so the next run goes on from there, also after a failure.
    Leads that came too late are written to ``database.late_table``. Leads
    without an account or a creation time belong nowhere.
    """
    reader = spark.readStream.schema(T.StructType([*SCHEMAS["leads"], T.StructField("delivery", T.DateType())]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda batch, epoch: add_deliveries(batch, epoch, base))
        .option("checkpointLocation", f"{base}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    steps = list(dict.fromkeys(r.step for r in _log(spark, base)))
    if steps:
        late = spark.read.parquet(*[f"{base}/{s}/late" for s in steps])
        replace_table(late, database, late_table)
    return _sessions(spark, base, steps, False).unionByName(_sessions(spark, base, steps[-1:], True))
