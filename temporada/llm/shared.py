"""Helpers the corpus operators share: words, column picking, shared storage, hot keys."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def word_count(text: Column) -> Column:
    """The number of words of a text (long); a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with its columns named _0, _1 and so on, so that no added column can clash."""
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))])


def pick(df: DataFrame, *names: str) -> DataFrame:
    """The named columns, matched exactly and by position.

    Other columns never interfere, even if their names differ from a wanted
    one only by case.
    """
    return numbered(df).select(*[F.col(f"_{df.columns.index(n)}").alias(n) for n in names])


def shared_folder(spark: SparkSession) -> str:
    """A new folder that the driver and all executors can reach.

    It lies under the session's checkpoint folder (``spark.checkpoint.dir``).
    Only a local session without that setting gets a temporary folder.
    """
    context = spark.sparkContext
    base = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="temporada-")
        context.setCheckpointDir(base)
    return os.path.join(base, f"temporada-{uuid.uuid4().hex}")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read again.

    This cuts the lineage: later steps neither repeat the work nor depend on
    executors that may be lost.
    """
    folder = shared_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Bytes up to which a table may be sent whole to every executor.
SMALL = 8 << 20


def is_small(table: DataFrame) -> bool:
    """Whether the rows of ``table``, written as JSON, take at most SMALL bytes."""
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size or 0) <= SMALL


def lookup(rows: DataFrame, table: DataFrame, key: str, spread_by: str, salts: int = 16) -> DataFrame:
    """Left join of ``rows`` with ``table`` (one row per key) where few keys may hold most rows.

    Each row of ``table`` is repeated ``salts`` times, and ``rows`` choose a
    copy by the hash of ``spread_by``, so a hot key spreads over that many
    partitions. A null key finds nothing.

    The copies are never broadcast: Spark judges them by the size of the files
    of ``table``, a small part of what they take in memory.
    """
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    return salted.join(copies.hint("merge"), [key, "_salt"], "left").drop("_salt")


def labelled(docs: DataFrame, labels: DataFrame, columns: tuple[str, ...], rows: int) -> DataFrame:
    """(doc_id, ``columns``, text) of at most ``rows`` documents of ``docs`` whose labels are all known.

    They are chosen by the hash of their doc_id, so labels of other documents
    change nothing. Of several texts with the same doc_id, the first in order
    is taken.
    """
    texts = pick(docs, "doc_id", "text")
    known = pick(labels, "doc_id", *columns).dropna().join(texts.select("doc_id"), "doc_id", "left_semi")
    known = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id", *columns).limit(rows))
    sample = texts.join(F.broadcast(known), "doc_id")  # ``rows`` bounds what is broadcast
    return sample.groupBy("doc_id", *columns).agg(F.min("text").alias("text"))
