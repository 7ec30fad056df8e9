import random
import re
from collections import Counter, defaultdict

import pytest

from skyledger.llm.passage_dedup import remove_repeated_passages
from tests.builders import collect_dicts
from tests.llm.corpus import collect_multiset, documents, generate_text, split_words


def brute_force_passage_dedup(rows, passage_length):
    def extract_passages(text):
        words = split_words(text)
        return [
            tuple(words[start : start + passage_length])
            for start in range(len(words) - passage_length + 1)
        ]

    docs_by_passage = defaultdict(set)
    for doc_id, text in rows:
        for passage in extract_passages(text):
            docs_by_passage[passage].add((doc_id is None, doc_id))
    for doc_id, text in rows:
        repeated, removed = set(), set()
        for start, passage in enumerate(extract_passages(text)):
            if len(docs_by_passage[passage]) > 1:
                repeated.update(range(start, start + passage_length))
            if min(docs_by_passage[passage])[1] != doc_id:
                removed.update(range(start, start + passage_length))
        leading_whitespace, *words = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", text or ""
        )
        yield doc_id, len(repeated), len(removed), leading_whitespace + "".join(
            w for i, w in enumerate(words) if i not in removed
        )


def make_edge_case_rows():
    rng = random.Random(0)
    source_words = generate_text(0, 300).split()

    def sample_excerpt():
        start = rng.randrange(250)
        return rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + rng.randrange(30, 90)]
        )

    texts = [
        None,
        "",
        "  ",
        "a " * 120,
        "a " * 55,
        "a b " * 40,
        f"{generate_text(1, 60)} {generate_text(1, 60)}",
    ]
    texts += [
        f" é😀{i} {sample_excerpt()} {generate_text(i, rng.randrange(9))} {sample_excerpt()}"
        for i in range(100, 130)
    ]
    texts += [generate_text(seed, 80, vocabulary=3) for seed in range(10)]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[8],
        (None, texts[9]),
        (99, generate_text(99, 70)),
        (99, generate_text(99, 70)),
    ]


@pytest.mark.parametrize(
    ("length", "suffixes_per_slice"), [(50, 20_000), (50, 2), (7, 3)]
)
def test_passage_removal_matches_brute_force(spark, length, suffixes_per_slice):
    result_df = remove_repeated_passages(
        documents(spark, make_edge_case_rows()), length, suffixes_per_slice
    )
    expected = Counter(brute_force_passage_dedup(make_edge_case_rows(), length))
    assert (
        collect_multiset(result_df, "doc_id", "repeated_words", "removed_words", "text")
        == expected
    )


def test_span_offsets_refer_to_original_text_even_at_end_of_long_document(spark):
    passage = generate_text(1, 50)
    filler = "😀 " + generate_text(2, 250_000)
    rows = [
        (1, f"{filler} {passage}"),
        (2, f"before {passage} after"),
        (3, generate_text(1, 49)),
    ]
    first_doc, duplicate_doc, short_doc = collect_dicts(
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id")
    )
    assert first_doc["spans"] == [
        {
            "start": len(filler) + 1,
            "end": len(rows[0][1]),
            "words": 50,
            "removed": False,
        }
    ]
    assert duplicate_doc["spans"] == [
        {"start": 7, "end": 7 + len(passage), "words": 50, "removed": True}
    ]
    assert (duplicate_doc["text"], short_doc["spans"]) == ("before after", [])


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
