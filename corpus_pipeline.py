"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that ``run`` writes as
Parquet to the session's shared folder and reads again as the next stage's documents.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstream.llm import exact_dedup, language_id, mixing, near_dedup, packing
from ledgerstream.llm.workspace import Workspace, read_documents


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, learning from the labelled ones."""
    dictionaries, least_margin = language_id.learn_languages(docs)
    return language_id.drop_unidentified(docs, dictionaries, least_margin=least_margin)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights, repeating or leaving out text."""
    mixed = mixing.mixed_texts(docs, mixing.mix_sources(docs))
    return mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language identification", drop_unidentified),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
