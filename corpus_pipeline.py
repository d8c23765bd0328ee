"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. Its result is stored as a Parquet table, which the next reads.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import mixing, near_duplicates, packing, quality, secrets
from wickline.llm.tokens import tokenizer_file
from wickline.plans.workspace import stage
from wickline.sources.files import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that fail the current quality policy."""
    return quality.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by the name of their kind."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat small sources up to twice, and store the documents in the order of the mixture."""
    mixed = mixing.mix_sources(docs, max_repeats=2.0)
    return mixed.repartitionByRange("mix_block", "mix_order").sortWithinPartitions("mix_block", "mix_order").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the texts into sequences of 1024 tokens.

    The workers have served the earlier stages too, so the encoder gets less memory than by itself.
    """
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), "leading", end_id=2, remembered_mb=50)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
