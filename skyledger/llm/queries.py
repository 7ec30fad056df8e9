"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from skyledger.llm.bpe.codec import round_trip
from skyledger.llm.documents import text_or_empty
from skyledger.llm.embeddings.dedup import find_near_duplicate_vectors
from skyledger.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from skyledger.llm.extraction.main_text import extract_main_text, train_extractor
from skyledger.llm.jaccard.join import jaccard_join
from skyledger.llm.language_id import predict_language, train_language_model
from skyledger.llm.mixing import plan_mix, round_robin_weights
from skyledger.llm.passage_dedup import remove_repeated_passages
from skyledger.llm.token_counts import count_tokens
from skyledger.operators.shaping import ensure_min_parallelism

SOURCE_WEIGHTS = (5, 2, 1)
BPE_VOCABULARY = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    model = train_extractor(_table(spark, data_dir, "pages"))
    texts = extract_main_text(
        _load_repartitioned_table(spark, data_dir, "pages"), model
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is held out for evaluation; null ids are also not trained on."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = _load_repartitioned_table(spark, data_dir, "documents")
    language = predict_language(
        col("text"), train_language_model(docs.filter(fold != 2))
    )
    predictions = docs.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a corpus-sized mix, with at most three copies per document."""
    plan = plan_mix(
        _table(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring whitespace, and identify the one to keep in each group."""
    digest = sha2(remove_whitespace(text_or_empty()), 256)
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", digest.alias("text_sha256")
    )
    return find_exact_duplicates(docs, carry=["text_sha256"]).drop("row_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words shared between documents and remove them from all but the first."""
    cleaned = remove_repeated_passages(
        _load_repartitioned_table(spark, data_dir, "documents")
    )
    has_repeats = (col("repeated_words") > 0).alias("has_repeats")
    return cleaned.select(
        "doc_id", has_repeats, "repeated_words", "removed_words", "spans", "text"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token ids and decoded text."""
    tokens = round_trip(
        _load_repartitioned_table(spark, data_dir, "documents"),
        vocabulary_path(BPE_VOCABULARY, tokenizer_dir),
    )
    return tokens.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors (cosine similarity of at least 0.9) and identify the one to keep in each group."""
    return find_near_duplicate_vectors(_table(spark, data_dir, "embeddings")).drop(
        "row_key"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model."""
    return count_tokens(
        _load_repartitioned_table(spark, data_dir, "documents"),
        vocabulary_path(SENTENCEPIECE_MODEL, tokenizer_dir),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    components = jaccard_join(
        _load_repartitioned_table(spark, data_dir, "documents"),
        shingle_words=4,
        threshold=0.85,
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


ALL = (
    page_texts,
    document_languages,
    source_mix,
    exact_copies,
    repeated_passages,
    bpe_round_trip,
    similar_embeddings,
    token_counts,
    similar_documents,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _load_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return ensure_min_parallelism(_table(spark, data_dir, name))
