"""``(spark, data_dir)`` entry points that run the operators on full corpus tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract,
    when,
)

from rateloom.llm import pii_labelers, secret_scan
from rateloom.llm.chat import expand_replies
from rateloom.llm.embedding_dedup import find_embedding_near_duplicates
from rateloom.llm.jaccard import cluster_by_jaccard
from rateloom.llm.mixing import assign_cyclic_weights, plan_mix
from rateloom.llm.packing import pack_documents
from rateloom.llm.pii import scan_personal_data
from rateloom.llm.quality import QualityFilter
from rateloom.llm.sharding import document_size, write_shards
from rateloom.llm.spans import summarize_spans
from rateloom.llm.tables import read_corpus
from rateloom.llm.tokens import vocabulary_path
from rateloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    match_listed_rule,
    mine_rules,
    url_host,
    url_path,
)
from rateloom.operators.skew import salted_join
from rateloom.sources.storage import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, connected component and keep flag."""
    return find_embedding_near_duplicates(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the hard filters and the rules' weighted vote."""
    scored = QualityFilter().assess(read_corpus(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per assistant turn."""
    return expand_replies(read_corpus(spark, data_dir, "conversations"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each piece's placement and token id checksum."""
    documents = read_corpus(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, vocabulary_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    placement_columns = "sequence_id", "offset", "window", "step_id", "device"
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *placement_columns
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials and other high-entropy strings in each document."""
    scanned = secret_scan.scan_secrets(
        read_corpus(spark, data_dir, "documents"), vocabulary_path(RANKS_FILE)
    )
    return summarize_spans(scanned, secret_scan.BASE_KINDS)


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% Jaccard similarity threshold on four-word shingles."""
    return cluster_by_jaccard(
        read_corpus(spark, data_dir, "documents"), width=4, min_percent=85
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate PII in each document."""
    scanned = scan_personal_data(read_corpus(spark, data_dir, "documents"))
    return summarize_spans(scanned, list(pii_labelers.BASE_KINDS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, capped at two copies per document."""
    documents = read_corpus(spark, data_dir, "documents")
    plan = plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        total_share=1.5,
        max_copies=2,
    )
    return plan.drop("fingerprint")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards of roughly equal byte size and return the manifest.

    Byte-balanced assignments are not guaranteed to be stable when the shard count changes, so ``grown_shard`` is null.
    """
    documents = read_corpus(spark, data_dir, "documents")
    return write_shards(documents, scratch_folder(spark, "shards"), n_shards=8).select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from the labelled pages."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(_label_urls(pages, read_corpus(spark, data_dir, "labels")))
    return classify_urls(pages, URL_RULES, mined_rules).drop("url")


def _label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label each URL by its matching listed rule; if none matches, block it when its document is low-quality or toxic.

    The document id is parsed from the trailing number in the URL path.
    """
    url = col("url")
    doc_id = regexp_extract(url_path(url), r"/([0-9]+)(?:/|\.html)?$", 1).try_cast(
        "long"
    )
    should_block = bool_or((col("quality") == 0) | (col("toxic") == 1))
    doc_labels = labels.groupBy("doc_id").agg(
        when(should_block, BLOCK).when(~should_block, ALLOW).alias("label")
    )
    labelled_pages = salted_join(
        pages.select("url", doc_id.alias("doc_id")), doc_labels, ["doc_id"], "left"
    )
    matched_rule = match_listed_rule(url_host(url), url_path(url), URL_RULES)
    return labelled_pages.select(
        "url", coalesce(matched_rule.verdict, "label").alias("verdict")
    )
