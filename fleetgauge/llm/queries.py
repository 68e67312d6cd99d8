"""Queries that run the corpus operators with production settings on full tables in ``data_dir``.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding). Large outputs are reported as digests, so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import kneser_ney, language_id
from fleetgauge.llm.exact_dedup import find_exact_duplicates, prefer_longest
from fleetgauge.llm.jaccard_join import find_near_duplicate_groups
from fleetgauge.llm.mixing import assign_round_robin_weights, plan_mix
from fleetgauge.llm.neighbours import find_nearest_neighbours
from fleetgauge.llm.packing import pack_documents
from fleetgauge.llm.perplexity import classify_quality
from fleetgauge.llm.secret_scan import KINDS, scan_secrets
from fleetgauge.llm.substring_dedup import remove_duplicate_substrings
from fleetgauge.llm.surrogates import replace_personal_data

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
# This key is public, so use it only for testing.
TRIAL_SURROGATE_KEY = b"surrogates for trials"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return one row per piece."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer_path(),
    )
    return with_checksums(pieces).drop("ids")


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, treating the document as a repository and its source as the owner."""

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(field: str, value: str) -> Column:
        return (
            F.size(F.filter("findings", lambda f: f[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    *base_counts, live_count = (count_findings("kind", kind) for kind in KINDS)
    return scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    ).select(
        "doc_id",
        *base_counts,
        F.sha2(
            format_spans(F.filter("findings", lambda f: f["kind"] != "live")), 256
        ).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        live_count,
        count_findings("verdict", "example"),
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count. A link is a Jaccard similarity >= 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, shingle_words=3, percent=90, count_links=True
    ).drop("row_key")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector whose id is divisible by 20, find its 20 nearest neighbours among all other vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    ).neighbours


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occur earlier in the corpus; return word counts and a digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), width=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts differ only in whitespace, marking the longest in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), preference=prefer_longest()
    ).drop("row_key")


def pseudonymised_texts(
    spark: SparkSession, data_dir: str, key: bytes = TRIAL_SURROGATE_KEY
) -> DataFrame:
    """Return each text with its personal data replaced by surrogates, and the number of mentions replaced."""
    scrubbed = replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    return scrubbed.select(
        "doc_id", "text", F.size("replaced").cast("bigint").alias("n_replaced")
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document with a model trained on all documents labelled high quality and not flagged as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    train_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )
    return classify_quality(
        docs, kneser_ney.train(docs.join(train_ids, "doc_id", "left_semi"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    )
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with round-robin source weights 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
