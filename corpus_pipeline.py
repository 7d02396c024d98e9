"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage is a function of (spark, docs, sf_dir). All but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm import bpe
from harvestry.llm.jaccard import JaccardJoin
from harvestry.llm.mixing import apply_mix_plan, mix_sources
from harvestry.llm.quality import importance_resample
from harvestry.llm.queries import STANDARD_MIX, read_table, standard_vocabulary
from harvestry.llm.secret_scan import scan_secrets
from harvestry.llm.spans import redact_spans
from harvestry.llm.tables import deduplicate_by_key, materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting the labeled high-quality examples.

    Drops rows with null or blank text or a null id, and deduplicates by id.
    """
    docs = _deduplicate_documents(docs)
    sampled_df = importance_resample(docs, read_table(spark, sf_dir, "labels")).filter(
        "keep"
    )
    return _filter_by_doc_ids(docs, sampled_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows are deduplicated by id first. Null and blank texts never count as duplicates and are kept.
    """
    docs = _deduplicate_documents(docs)
    return _filter_by_doc_ids(
        docs, JaccardJoin(docs).components().filter("doc_id = component_id")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``; other rows are unchanged."""
    scanned_df = scan_secrets(
        docs.select(F.struct("*").alias("row")), text_col="row.text"
    )
    text = redact_spans(F.col("row.text"), F.col("spans"))
    redacted = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        redacted = redacted.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.size("spans") > 0, redacted).otherwise(F.col("row"))
    return scanned_df.select(F.inline(F.array(row)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the standard mix in training order, with one row each time a document is sampled.

    Null and blank texts are never sampled, and a null source is treated as a separate source.
    """
    docs = _deduplicate_documents(docs)
    return apply_mix_plan(docs, mix_sources(docs, **STANDARD_MIX))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and check that it round-trips; null text has no tokens."""
    return bpe.encode_and_decode(docs, standard_vocabulary()).select(
        "doc_id",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, "doc_id", greatest_by="text")


def _filter_by_doc_ids(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    ids_df = selected_df.select(F.col("doc_id").alias("kept_id"))
    return docs.join(ids_df, docs["doc_id"] == ids_df["kept_id"], "left_semi")
