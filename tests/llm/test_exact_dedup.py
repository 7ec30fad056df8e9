from collections import Counter, defaultdict

from skyledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import collect_multiset, documents, generate_text, split_words


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for row in rows:
        groups["".join(split_words(row[1]))].append(row)
    for group in groups.values():
        canonical = min(
            group, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        yield from (
            (row[0], canonical[0], len(group), row == canonical) for row in group
        )


def test_duplicate_groups_match_brute_force_across_block_levels(spark):
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "a\0",
        "a\xa0",
        "abcd",
        "ab\vcd",
        "abcda",
        "abcdabcd",
        "abcdabcdabcd",
        "abcd" * 4,
    ]
    texts += [
        "abcdefgh",
        "efghabcd",
        "abcdefghi",
        "abc def\r\nghi",
        "é😀é😀",
        "é😀 é😀",
        "ABCD",
    ]
    rows = [
        *enumerate(texts),
        (3, "a"),
        (3, "same id"),
        (None, "a"),
        (None, "no id at all"),
        (14, "abcdefghi"),
    ]
    rows += [(100 + i, "the hot text" + " " * (i % 3)) for i in range(1500)]
    result_df = find_exact_duplicates(documents(spark, rows), block_bytes=4)
    assert collect_multiset(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(brute_force_dedup(rows))


def test_compares_long_texts_in_full_and_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 400_000)
    docs_df = documents(
        spark,
        [
            (1, long_text + "a"),
            (2, long_text + "b"),
            (3, long_text + " a"),
            (2, long_text + "b"),
            (4, None),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df, block_bytes=1 << 19)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "row_key") == {
        (2, "extra"): 1,
        (3, "extra"): 1,
        (4, "extra"): 1,
    }


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
