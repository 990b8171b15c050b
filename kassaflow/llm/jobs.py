"""Entry points of the text-corpus operators: each takes ``(spark, source_folder)`` and reads whole tables.

Tables are read as ``<folder>/<name>.parquet``: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Tokenizer files come from the folder in the
environment variable ``TOKENIZER_DIR`` unless ``tokenizers`` names another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.llm.byte_bpe import encode_documents
from kassaflow.llm.centroids import cluster_vectors
from kassaflow.llm.decontamination import find_passages
from kassaflow.llm.html_text import extract_text
from kassaflow.llm.language_model import score_texts, train_language_model
from kassaflow.llm.licenses import find_licenses
from kassaflow.llm.near_duplicates import near_duplicate_groups
from kassaflow.llm.ranked_search import build_index, search
from kassaflow.llm.sharding import shuffle_into_shards
from kassaflow.llm.simhash import simhash_groups
from kassaflow.llm.token_counts import count_tokens
from kassaflow.llm.toxicity import fit_toxicity, score_toxicity
from kassaflow.llm.winnowing import compare_with_next, likeness
from kassaflow.operators.sequence import materialize

TOKEN_LIMIT = 2048


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """A fixed pseudo-random fold of a document by its id; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of each document by a neural model and by word frequencies; one fold in seven is held out."""
    documents = read(spark, folder, "documents")
    model = train_language_model(documents.where(id_remainder(7) != 2))
    return score_texts(documents, model).select(
        "doc_id", (id_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.value.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; labels of one fold in five are held out."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = fit_toxicity(documents, labels.where(id_remainder(5) != 0))
    return score_toxicity(documents, model).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate group, and whether it is the one that stays."""
    return near_duplicate_groups(read(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark passages, and from which items."""
    found = find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def byte_bpe_codes(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of what decoding them gives back."""
    return encode_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers),
                            keep_ids=False)


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    counts = count_tokens(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and its place there after a full shuffle; shards hold equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read(spark, folder, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and statements in each document."""
    found = find_licenses(read(spark, folder, "documents"))
    labels = F.array_union("phrase_labels", F.transform("matches", lambda m: m["label"]))
    best = F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places")["start"].alias("first_word"), F.array_max("places")["start"].alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of each document and of an edited copy, and how alike they are."""
    def text_of(hashes: str):
        return F.array_join(F.transform(hashes, lambda h: F.hex(h)), " ")

    return compare_with_next(read(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), text_of("hashes").alias("fingerprint"),
        text_of("edited_hashes").alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"))


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster and distance, with its cluster's inertia, the whole inertia and a digest of the centroid."""
    found = cluster_vectors(read(spark, folder, "embeddings"))
    members = materialize(found.members, "clustered_vectors")
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(found.centroids)],
                                    "cluster int, components string")
    # One row for each cluster.
    clusters = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(digests, "cluster")
    inertia = members.agg(F.sum("distance").alias("inertia"))
    return members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia.scalar().alias("inertia"),
        F.sha2("components", 256).alias("centroid_sha256"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and its group of near-duplicates."""
    return simhash_groups(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_search(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` documents that rank highest for each benchmark item."""
    index = materialize(build_index(read(spark, folder, "documents")), "search_index")
    return search(index, read(spark, folder, "benchmark"), k)
