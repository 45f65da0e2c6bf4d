"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the full output of the previous stage and the corpus directory.
All stages except the last preserve their input columns, including any they do not use.
Empty input produces empty output, and texts are processed in full regardless of length.

    spark-submit corpus_pipeline.py --data /data/corpus --output /data/pieces
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from playmart.llm.cli import run_command
from playmart.llm.corpus import documents
from playmart.llm.exact_dedup import drop_exact_duplicates
from playmart.llm.languages import fit_language_model
from playmart.llm.near_dedup import drop_near_duplicates
from playmart.llm.packing import pack_documents
from playmart.llm.queries import standard_mixture
from playmart.sources.scratch import materialize, release

MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least `MIN_LANGUAGE_SHARE` for one of the labelled languages.

    Texts that are null, empty or contain no letters are dropped. If no row has a `lang`, all rows
    are dropped. Rows are scored on text alone, so duplicates and nulls in other columns have no
    effect.
    """
    return docs.filter(
        fit_language_model(docs).identify()["score"] >= MIN_LANGUAGE_SHARE
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. See `drop_exact_duplicates`."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group. See `drop_near_duplicates`."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the mixture weights, returning one row per sampled full or partial document.

    A document sampled twice appears twice with the same id. Texts with no words are dropped, null
    is treated as its own source, and duplicate rows and null ids are sampled like any other row.
    """
    mixed = standard_mixture(docs).texts()
    return mixed.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks packed into 1024-token sequences, with ids. See `pack_documents`."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    run_command(run)
