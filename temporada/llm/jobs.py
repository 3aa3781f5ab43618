"""One job per operator: each takes a session and the folder with the corpus tables.

The tables are Parquet: ``documents`` (doc_id, text, source), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding), ``conversations`` (conv_id, turn, role, text) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from temporada.llm import chat, contamination, licenses, mixing, neighbours, packing, phrases, quality, simhash, toxicity, urls, warc
from temporada.llm.shared import pick, shared_folder

#: The labelled kinds of unwanted text, in the order of the classifier chain.
CATEGORIES = ("low_quality", "toxic")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A corpus table."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_chain(docs: DataFrame, spark: SparkSession, folder: str) -> toxicity.Chain:
    """A chain trained on the labels of ``docs``: first low quality, then toxicity."""
    labels = pick(read(spark, folder, "labels"), "doc_id", "quality", "toxic")
    return toxicity.learn(docs, labels.withColumn("low_quality", 1 - F.col("quality")), CATEGORIES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and index what can be read back from them."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return warc.archived_pages(read(spark, folder, "pages"), shared_folder(spark), now)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return licenses.licences(read(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a classifier chain trained on the labelled ones."""
    docs = read(spark, folder, "documents")
    return toxicity.scored(docs, toxicity_chain(docs, spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the address of every page."""
    pages = read(spark, folder, "pages")
    return urls.judged(pages, judge=urls.judge_from(read(spark, folder, "documents"), pages))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labelled ones."""
    docs = read(spark, folder, "documents")
    return quality.judged(docs, quality.learn(docs, read(spark, folder, "labels")))


def conversation_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What can be read back from every formatted conversation."""
    return chat.digests(read(spark, folder, "conversations"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mixture_plan(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    return neighbours.neighbours(read(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.packed_documents(read(spark, folder, "documents"), tokenizer_file())


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items."""
    return contamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return phrases.collocations(read(spark, folder, "documents"))
