"""Predefined queries that run each operator over a full table, as functions of (spark, data_dir).

``data_dir`` contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding), each as ``<table>.parquet``. Long output values are hashed.
"""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm import bpe
from harvestry.llm.bpe_vocabulary import Vocabulary
from harvestry.llm.embedding_dedup import embedding_near_duplicates
from harvestry.llm.jaccard import JaccardJoin
from harvestry.llm.lm_scoring import cross_entropy_difference
from harvestry.llm.mixing import mix_sources
from harvestry.llm.personal_data import SEED_PATTERNS, find_personal_data
from harvestry.llm.quality import importance_resample
from harvestry.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from harvestry.llm.spans import PATTERN_EVIDENCE, format_spans
from harvestry.llm.substrings import remove_repeated_passages
from harvestry.llm.top_k import exact_top_k
from harvestry.llm.vectors import is_finite
from harvestry.sources.dataset import Dataset

# The standard mix: round-robin source weights, a budget of 1.5x the corpus, and up to two epochs.
STANDARD_MIX = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full Parquet table from ``data_dir``."""
    return spark.read.parquet(Dataset(spark, data_dir).path(table))


def standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from ``tokenizer_dir`` or $TOKENIZER_DIR."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(os.path.join(vocab_dir, "byte_bpe_50k.json"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's e-mails, IPs, card and phone numbers, and bootstrapped identifiers."""
    findings = find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(findings, SEED_PATTERNS)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality-based importance weight and whether it is sampled."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return importance_resample(docs, labels)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's selected word count and first offset in the standard mix."""
    plan = mix_sources(read_table(spark, data_dir, "documents"), **STANDARD_MIX)
    return plan.withColumn("first_offset", F.get("offsets", 0)).drop("offsets")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = standard_vocabulary(tokenizer_dir)
    encoded = bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, targeting high-quality, non-toxic examples."""
    examples = read_table(spark, data_dir, "labels").filter("quality = 1 AND toxic = 0")
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), examples)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret assignments, access ids, long hex strings and validated keys."""
    return _build_span_report(
        scan_secrets(read_table(spark, data_dir, "documents")), SECRET_PATTERNS
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine similarity >= 0.95) and its cluster."""
    return embedding_near_duplicates(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, quantised to 1/256 steps."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    quantised = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = embeddings.select("vec_id", quantised.alias("embedding"))
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5, exclude_self=True)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages and return word counts and a digest of each cleaned text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    text_digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", text_digest)


def _build_span_report(findings: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return per-kind counts and a digest of the fixed-pattern spans, plus a list of all spans."""
    pattern_spans = F.filter("spans", lambda span: span["evidence"] == PATTERN_EVIDENCE)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return findings.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
