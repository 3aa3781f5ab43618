"""Running lead counts per season and stage while leads arrive as files.

New Parquet files of leads are picked up as a Structured Streaming file
source. The counts are a streaming aggregation in complete mode: the state
holds one row per (season, stage) pair, so it stays small however many
leads arrive. Every micro-batch replaces the output table with the full,
current counts, which makes a replayed batch harmless. The query's
checkpoint records which files were consumed and the aggregation state, so
a stopped job resumes where it left off: no file is counted twice and none
is lost. Late-logged leads count under their season whenever they arrive.

An append-only stream only gains files. If a file that was there before is
gone or has changed, the leads were exported anew: the job then starts
afresh with all files instead of keeping counts of rows that no longer exist.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporada.sources.catalog import ensure_database, replace_table
from temporada.sources.schemas import SCHEMAS


def lead_stage_counts(leads: DataFrame) -> DataFrame:
    """(season, stage_id, leads): rows per season and stage, NULL a value of its own."""
    return leads.groupBy("season", "stage_id").agg(F.count(F.lit(1)).alias("leads"))


def _files(spark: SparkSession, source: str) -> DataFrame:
    """Path, time and size of every Parquet file of ``source``, a file or a folder."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    return found.select("path", "modificationTime", "length")


def _run_of(spark: SparkSession, source: str, base: str) -> str:
    """The name of the run to resume, or a new one if earlier files changed; lists the files seen."""
    now = _files(spark, source)
    try:
        seen = spark.read.parquet(f"{base}/files")
        last = seen.orderBy(F.desc("at")).first()
        run = last.run if last else None
        known = seen.where(F.col("run") == run).select(*now.columns)
        if run is None or not known.exceptAll(now).isEmpty():
            run = None
    except AnalysisException:  # nothing was written yet
        run = None
    if run is None:
        run = uuid.uuid4().hex
        new = now
    else:
        new = now.exceptAll(known)
    listed = new.withColumn("run", F.lit(run)).withColumn("at", F.current_timestamp())
    listed.coalesce(1).write.mode("append").parquet(f"{base}/files")
    return run


def run_lead_stage_counts(
    spark: SparkSession, source: str, base: str, database: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count every lead file of ``source`` (a Parquet file or folder) and return the counts.

    State is kept under ``base``, and the counts in ``database.table``. The
    query runs until the files present at start are consumed
    (``availableNow``), then stops; running it again later picks up only the
    files added since.
    """
    run = _run_of(spark, source, base)
    reader = spark.readStream.schema(SCHEMAS["leads"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # the braces make a pattern of the path, which may then name a single file
    counts = lead_stage_counts(reader.parquet(f"{source[:-1]}{{{source[-1]}}}"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        replace_table(batch, database, table)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{base}/{run}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not spark.catalog.tableExists(f"{database}.{table}"):  # written by an earlier session
        location = ensure_database(spark, database)
        spark.catalog.createTable(f"{database}.{table}", f"{location}/{table}", "parquet")
    spark.catalog.refreshTable(f"{database}.{table}")  # the stream writes in a session of its own
    return spark.table(f"{database}.{table}")


def state_root(spark: SparkSession) -> str:
    """The shared folder for stream state: the session's checkpoint folder.

    Falls back to the streaming checkpoint setting, then to the warehouse.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.sql.streaming.checkpointLocation", None
    )
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stream_state"
    return root.rstrip("/")


def source_key(source: str) -> str:
    """A short stable name for the state and table of one source."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
