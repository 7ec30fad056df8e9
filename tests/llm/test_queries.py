"""Tests for the corpus queries and the corpus pipeline on the sample tables."""

import html
import re
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skyledger.llm import queries, statements
from skyledger.sources.scratch import materialize
from tests.builders import collect_dicts, values
from tests.comparing import assert_tables_equal
from tests.llm.corpus import documents, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def column(data_dir, table_name, sort_key, column_name):
    return (
        pq.read_table(f"{data_dir}/{table_name}.parquet")
        .sort_by(sort_key)[column_name]
        .to_pylist()
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, statements.EXACT_COPIES_SQL),
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["exact_copies", "similar_documents"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/documents.parquet')"
        )
        assert_tables_equal(query(spark, data_dir), pa.table(connection.sql(statement)))


def test_page_texts_extracts_article_text(spark, data_dir):
    pages = column(data_dir, "pages", "page_id", "html")
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages
    )
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    rows = collect_dicts(queries.page_texts(spark, data_dir).orderBy("page_id"))
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (text, len(text)) for text in expected
    ]


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir):
    rows = collect_dicts(queries.document_languages(spark, data_dir).orderBy("doc_id"))
    labels = column(data_dir, "documents", "doc_id", "lang")
    correct = [
        row["lang_pred"] == lang
        for row, lang in zip(rows, labels, strict=True)
        if row["held_out"]
    ]
    assert len(correct) > 30 and sum(correct) >= 0.97 * len(correct)


def test_each_pipeline_stage_retains_expected_documents(spark):
    text = generate_text(1, 200)
    rows = [
        (1, text, "en", "a", None),
        (2, text + " ", "en", "a", 1),
        (3, text + " more", "en", "a", 1),
    ]
    rows += [
        (4, None, None, None, None),
        (5, "123", "en", "a", 3),
        *[(6, generate_text(2, 80), None, None, None)] * 2,
    ]
    docs = documents(spark, rows, SCHEMA)
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""), name)
        doc_ids_by_stage[name] = values(docs, "doc_id")
    assert list(doc_ids_by_stage.values()) == [
        [1, 2, 3, 6, 6],
        [2, 3, 6],
        [2, 6],
        [2, 6],
        [2, 6],
    ]
    assert min(values(docs, "n_tokens")) >= 80


def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
