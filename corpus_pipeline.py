"""From raw documents to packed training sequences, one written table per stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingflow.llm.mixing import mix_documents
from bookingflow.llm.near_text import drop_near_duplicates
from bookingflow.llm.packing import pack_in_order
from bookingflow.llm.personal_data import redact_documents
from bookingflow.llm.quality_rules import keep_good_documents
from bookingflow.llm.saved import saved
from bookingflow.session import Tables


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced, and their length brought up to date."""
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, shard by shard in random order. A shard spans as many tasks
    as its size asks for."""
    order = ["shard", "position"]
    return mix_documents(docs).repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of token ids, in the order of the mix."""
    return pack_in_order(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over a corpus folder's documents; each writes a table that the next one reads."""
    docs = Tables(spark, folder)["documents"]
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
