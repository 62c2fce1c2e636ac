"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir). ``run`` applies them in
order to the documents of a data folder; every stage's result is written as
Parquet and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orrery.llm import mixing, packing, secret_scan, simhash, toxicity
from orrery.llm.queries import packing_input, tokenizer_settings
from orrery.runtime import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that their nearest labelled examples do not call toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("toxic_score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secret_scan.redact_secrets(docs)


def draw_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics come closer to balance."""
    return mixing.mix(docs, tokenizer_settings()).where("mix_selected").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document goes in training sequences."""
    return packing.pack(packing_input(docs, tokenizer_settings()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixture", draw_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    ws = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = ws.persist(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
