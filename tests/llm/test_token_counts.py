import random
import re

import pytest
from sentencepiece import SentencePieceProcessor

from skyledger.llm.queries import SENTENCEPIECE_MODEL, vocabulary_path
from skyledger.llm.token_counts import (
    PrefixTrie,
    UnigramScorer,
    count_tokens,
    get_piece_log_probabilities,
)
from tests.builders import collect_dicts
from tests.llm.corpus import documents, generate_text


def viterbi_segment(text, scores):
    """Run Viterbi on the full text without prefix sharing and return the log-probability and token count."""
    unk_score = min(scores.values()) - 10
    max_piece_len = max(map(len, scores))
    best = [(0, 0)]
    for end, char in enumerate(text, 1):
        starts = [
            start
            for start in range(max(end - max_piece_len, 0), end)
            if text[start:end] in scores
        ]
        edges = [(start, scores[text[start:end]], 1) for start in starts]
        edges += [] if char in scores else [(end - 1, unk_score, len(char.encode()))]
        best.append(
            min(
                (best[pos][0] - round(score * 2**16), best[pos][1] + tokens)
                for pos, score, tokens in edges
            )
        )
    return -best[-1][0] / 2**16, best[-1][1]


@pytest.mark.parametrize("bytes_per_trie", [50, 1 << 20])
def test_token_counts_match_reference_viterbi(spark, bytes_per_trie):
    path = vocabulary_path(SENTENCEPIECE_MODEL)
    model = SentencePieceProcessor(model_file=path)
    texts = [
        None,
        "",
        " ",
        "the then theory theories the",
        "  two  spaces   \n\ttabs ",
        "é😀𒀀 漢字\0▁",
    ]
    texts += [
        generate_text(0, 3000),
        "".join(random.Random(0).choices("etaoinsh", k=5000)),
    ]
    rows = [(None, "no id"), *enumerate(texts), (9, "twice"), (9, "twice")]
    actual = collect_dicts(
        count_tokens(documents(spark, rows), path, bytes_per_trie).orderBy("doc_id")
    )
    scores = get_piece_log_probabilities(model)
    normalised = [model.normalize(text or "") for _, text in rows]
    expected = [viterbi_segment(text, scores) for text in normalised]
    assert [(row["log_probability"], row["n_tokens"]) for row in actual] == expected
    assert [row["n_pre_tokens"] for row in actual] == [
        len(re.findall("▁+", text)) for text in normalised
    ]


def test_trie_shares_prefixes_and_scorer_breaks_ties_by_fewest_tokens():
    trie = PrefixTrie(["a", "ab", "abb", "b"])
    assert trie.size == 5
    costs = UnigramScorer({"a": -1.0, "b": -1.0, "ab": -2.0, "bb": -9.0}).forward_costs(
        trie
    )
    assert costs[trie.terminals].imag.tolist() == [1, 1, 2, 1]


def test_count_tokens_handles_empty_table(spark):
    assert (
        count_tokens(documents(spark, []), vocabulary_path(SENTENCEPIECE_MODEL)).count()
        == 0
    )
