"""Pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet``. Each stage takes the session, the previous stage's output and that
directory. Its result is checkpointed to Parquet and read back, so losing an executor recomputes at most one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm import language_id
from fleetgauge.llm.exact_dedup import drop_exact_duplicates, prefer_longest
from fleetgauge.llm.jaccard_join import drop_near_duplicates
from fleetgauge.llm.mixing import assign_round_robin_weights, mix
from fleetgauge.llm.packing import pack_documents
from fleetgauge.llm.queries import (
    SOURCE_WEIGHTS,
    default_tokenizer_path,
    read_table,
    with_checksums,
)
from fleetgauge.session import build_session
from fleetgauge.storage import discarding_scratch, scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop documents with no dominant language."""
    return language_id.filter_by_language_score(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs, preference=prefer_longest())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (80% Jaccard similarity on five-word shingles) and keep the lowest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ``doc_id``."""
    return mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 1,024-token sequences, with their ids; ``packing.assemble_sequences`` joins them."""
    return with_checksums(pack_documents(docs, default_tokenizer_path()))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. A stage's scratch files are deleted once its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_dir = scratch_folder(spark, stage_name)
        with discarding_scratch(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
