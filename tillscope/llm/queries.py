"""Jobs that each run one corpus operator with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tillscope.llm import (
    decontamination,
    fuzzy_lines,
    main_text,
    minhash,
    neighbours,
    packing,
    quality,
    sharding,
    toxicity,
)
from tillscope.llm.tables import read_ratings, read_table
from tillscope.llm.token_counts import with_token_counts
from tillscope.llm.tokenizer_files import tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20

NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 13-grams and the items it matches."""
    report = decontamination.measure_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected quality grade, probability of passing, and `kept` flag."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.fit_quality(docs, read_ratings(spark, sf_dir, "quality"))
    scored_df = quality.with_quality(docs, model)
    return scored_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over a 1,024-token context limit."""
    counts_df = with_token_counts(
        read_table(spark, sf_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return fuzzy_lines.deduplicate_lines(docs)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 85% similarity of three-word shingles."""
    config = minhash.MinHash(shingle_words=3, min_percent=85)
    return minhash.find_near_duplicates(read_table(spark, sf_dir, "documents"), config)


def sequence_packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a manifest of each document chunk's position in 2,048-token training sequences."""
    docs = read_table(spark, sf_dir, "documents")
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return packing.build_manifest(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours of every twentieth embedding, by inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def mixture_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of equal row count, stratified by source."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    record_size = length(text_bytes).cast("long") + RECORD_HEADER_BYTES
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        record_size.alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.with_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected severity, toxicity probability and `toxic` flag."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_severity(docs, read_ratings(spark, sf_dir, "toxic"))
    scored_df = toxicity.with_severity(docs, model)
    return scored_df.select("doc_id", "expected_severity", "toxic_probability", "toxic")


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and markup."""
    pages = read_table(spark, sf_dir, "pages")
    extracted_df = main_text.with_main_text(pages, main_text.fit_labeller(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)
