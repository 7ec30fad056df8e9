"""Corpus pipeline: language filtering, exact and near deduplication, source mixing and tokenization.

Every stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
return complete input rows and preserve any extra columns. Empty input produces empty output at every stage.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from skyledger.llm.bpe.codec import round_trip
from skyledger.llm.exact_dedup import drop_exact_duplicates
from skyledger.llm.jaccard.join import drop_near_duplicates
from skyledger.llm.language_id import filter_by_language_score, train_language_model
from skyledger.llm.mixing import mix_sources, round_robin_weights
from skyledger.llm.queries import BPE_VOCABULARY, SOURCE_WEIGHTS, vocabulary_path
from skyledger.operators.shaping import ensure_min_parallelism
from skyledger.session import build_session
from skyledger.sources.scratch import materialize_step


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on the labelled documents and keep those with a language probability above 0.5.

    Drops texts that are null or contain no letters, and drops all rows if none is labelled. A row is not dropped
    just because its ``lang`` is null.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and treating null as empty. Keeps the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words are kept, but only once if repeated."""
    return drop_near_duplicates(
        ensure_min_parallelism(docs), shingle_words=5, threshold=0.8
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so that word counts match the source weights. Null counts as a source."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, the ``decoded`` text and ``n_tokens`` per row. Null text yields no tokens."""
    tokens = round_trip(ensure_min_parallelism(docs), vocabulary_path(BPE_VOCABULARY))
    return tokens.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix),
    ("bpe_round_trip", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_step(partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
