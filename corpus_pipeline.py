"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before it kept, and
the folder with the corpus tables. Its result is written as Parquet and read
again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporada.llm import jobs, mixing, packing, quality, simhash, toxicity
from temporada.llm.shared import numbered, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the classifier chain finds toxic."""
    chain = jobs.toxicity_chain(docs, spark, folder)
    text = F.col(f"_{docs.columns.index('text')}")
    return numbered(docs).where(toxicity.probabilities(text, chain)[len(chain.categories) - 1] < 0.5).toDF(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the learned quality rules."""
    return quality.kept(docs, quality.learn(docs, jobs.read(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces and pack these into sequences of 2048 tokens."""
    return packing.packed_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in ``folder``."""
    docs = jobs.read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
