"""Corpus pipeline that turns raw documents into training sequences: filter, deduplicate, mask secrets, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last return the ``documents`` schema and ignore extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from rateloom.llm.jaccard import drop_near_duplicates
from rateloom.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from rateloom.llm.packing import pack_documents
from rateloom.llm.plans import (
    END_OF_DOCUMENT_ID,
    RANKS_FILE,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
)
from rateloom.llm.quality import QualityFilter
from rateloom.llm.secret_scan import scan_secrets
from rateloom.llm.tables import read_corpus
from rateloom.llm.tokens import vocabulary_path
from rateloom.sources.storage import checkpoint, scratch_tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text. Only ``text`` is checked."""
    return QualityFilter().keep(docs.select(DOCUMENT_COLUMNS))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID from each near-duplicate cluster.

    Clusters are connected components of documents that share an ID or have at least 80% Jaccard similarity on
    five-word shingles. Rows with a null ID are not clustered and are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, min_percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with ``[SECRET]`` and recompute ``n_chars`` for masked rows. Other rows are unchanged."""
    scanned = scan_secrets(docs.select(DOCUMENT_COLUMNS), vocabulary_path(RANKS_FILE))
    n_chars = when(size("spans") > 0, length("masked_text")).otherwise(col("n_chars"))
    return scanned.withColumns({"text": col("masked_text"), "n_chars": n_chars}).select(
        DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, using each document at most twice. Repeated rows keep their ``doc_id``.

    A null source is treated as its own source. Documents with no words do not contribute to the mix and are dropped.
    """
    documents = docs.select(DOCUMENT_COLUMNS)
    plan = plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        total_share=1.5,
        max_copies=2,
    )
    return apply_mix(documents, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of up to 2,048 tokens.

    Returns one row per document chunk with its token IDs. Null or empty text yields only the end-of-document token.
    """
    chunks = pack_documents(docs, vocabulary_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing intermediate Parquet to shared storage.

    Only the final stage's input is retained, because the returned DataFrame still reads from it.
    """
    *initial_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    docs = read_corpus(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for stage in initial_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        docs = checkpoint(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
