"""Jobs over the tables of a data folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm import cross_polytope, main_text, mixing, packing, pivot_search, ranked_search, secret_scan, simhash, token_store, toxicity, urls
from orrery.runtime import Workspace

#: Which hosts and paths to take pages from: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_settings(path: str | None = None) -> str:
    """The tokenizer's JSON, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token ids, read the store back and return each document's place, length and checksum."""
    settings = tokenizer_settings(tokenizer)
    path = Workspace(spark, "token-store").new_path("store")
    token_store.write_tokens(_table(spark, data_dir, "documents"), path, settings)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return main_text.main_text(_table(spark, data_dir, "pages"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.scan(_table(spark, data_dir, "documents").select("doc_id", "text"))
    fixed = F.filter("secret_spans", lambda s: s["kind"] != "random")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours found for every hundredth vector."""
    return cross_polytope.nearest_neighbours(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", k=10, query_step=100)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones, with the examples behind it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxic_evidence").alias("evidence"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, data_dir, "pages"), rules)


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, probability and draw of every document for a balanced mixture."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"), tokenizer_settings())
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "mix_weight", "mix_probability", "mix_selected")


def packing_input(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """What packing needs of documents: their length in token ids with the end id, and copies as clusters whatever their case and spacing."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), r"\s+", " "))
    length = token_store.count_tokens(F.col("text"), tokenizer_json) + 1
    return docs.select("doc_id", length.alias("length"), "source", F.xxhash64(plain).alias("cluster"))


def near_copies_as_clusters(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``items`` with near-duplicate components as clusters; rows without a doc_id keep the cluster they have."""
    near = simhash.near_duplicates(docs).groupBy(F.col("doc_id").alias("near_id")).agg(F.min("component_id").alias("component"))
    joined = items.join(near, items.doc_id == near.near_id, "left")
    return joined.withColumn("cluster", F.coalesce("component", "cluster")).select(*items.columns)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4096 token ids, near duplicates apart."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack(near_copies_as_clusters(docs, packing_input(docs, tokenizer_settings())))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five vectors with the largest inner product for every fiftieth vector, exactly."""
    return pivot_search.largest_inner_products(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", k=5, query_step=50)


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest-scoring documents for every benchmark item."""
    return ranked_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
