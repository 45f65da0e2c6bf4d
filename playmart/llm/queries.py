"""Predefined queries that run each corpus operator on a full table with default settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size

from playmart.llm import corpus
from playmart.llm.block_classifier import learn_from_markup
from playmart.llm.embedding_dedup import find_near_duplicate_vectors
from playmart.llm.exact_dedup import find_exact_duplicates
from playmart.llm.extraction import extract_main_text
from playmart.llm.languages import fit_language_model
from playmart.llm.licenses import find_licenses
from playmart.llm.mixing import Mixture, mix_sources, round_robin_weights
from playmart.llm.near_dedup import find_near_duplicates
from playmart.llm.packing import pack_documents
from playmart.llm.sharding import assign_shards, shard_for_key
from playmart.llm.substrings import find_repeated_passages, remove_repeated_passages
from playmart.session import repartition_small_input

SHARDS = 24
RECORD_HEADER_BYTES = 8
SOURCE_WEIGHTS = (5, 2, 1)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licenses declared or quoted in each document, with their locations."""
    matches = find_licenses(repartition_small_input(corpus.documents(spark, data_dir)))
    return matches.withColumn("n_licenses", size("licenses"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 equally weighted shards and report their shard after scaling to 25."""
    text = corpus.to_utf8_bytes("text")
    records = corpus.documents(spark, data_dir).select(
        "doc_id",
        (length(text).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = shard_for_key(col("doc_id"), [1.0] * (SHARDS + 1))
    return assign_shards(records, [1.0] * SHARDS).withColumn(
        "grown_shard", rebalanced_shard
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also appear in an earlier document from each document's text."""
    docs = corpus.documents(spark, data_dir)
    return remove_repeated_passages(docs, find_repeated_passages(docs))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster vectors with the same label and a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(corpus.embeddings(spark, data_dir))


def standard_mixture(docs: DataFrame) -> Mixture:
    """Mix sources by `SOURCE_WEIGHTS` with a budget of 1.5x the word count, up to two epochs."""
    return mix_sources(
        docs, round_robin_weights(SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `standard_mixture` samples from each document."""
    return standard_mixture(corpus.documents(spark, data_dir)).usage()


def packed_layout(docs: DataFrame) -> DataFrame:
    """Return segment positions in 1024-token sequences, replacing token ids with a checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packed_layout` of all documents."""
    return packed_layout(corpus.documents(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    docs = corpus.documents(spark, data_dir)
    prediction = fit_language_model(docs.filter(~_is_held_out())).identify()
    predicted = docs.select(
        "doc_id", _is_held_out().alias("held_out"), prediction.alias("guess")
    )
    return predicted.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text using a classifier trained on the crawl's own markup."""
    pages = corpus.pages(spark, data_dir).select("page_id", "url", "html")
    extracted = extract_main_text(pages, learn_from_markup(pages))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace."""
    return find_exact_duplicates(corpus.documents(spark, data_dir))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its near-duplicate cluster."""
    return find_near_duplicates(corpus.documents(spark, data_dir))
