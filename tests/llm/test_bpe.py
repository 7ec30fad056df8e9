import json
import random
from itertools import cycle, islice
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.bpe.codec import decode_tokens, encode_texts, round_trip
from skyledger.llm.bpe.machines import Decoder, Encoder
from skyledger.llm.bpe.transducer import Merge, MergeTransducer, compute_lookahead
from skyledger.llm.queries import vocabulary_path
from tests.builders import make_df, collect_dicts, values
from tests.llm.corpus import documents, generate_text

FRAGMENTS = [
    "'s",
    "'RE",
    " ",
    "  \n",
    "\x1c",
    "\x85",
    "İ",
    "ΟΔΟΣ",
    "é",
    "😀",
    "42",
    "!!",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def machines(request):
    path = vocabulary_path(request.param)
    config = json.loads(Path(path).read_bytes())
    return Encoder(config), Decoder(config), Tokenizer.from_file(path)


def reference_bpe_merge(merges, symbols):
    word = "".join(map(chr, symbols))
    for left, right, merged in merges:
        word = word.replace(chr(left) + chr(right), chr(merged))
    return list(map(ord, word))


@pytest.mark.parametrize("seed", range(10))
def test_streaming_merge_matches_reference_for_random_merge_lists(seed):
    rng = random.Random(seed)
    for _ in range(30):
        pairs = {}
        for _ in range(rng.randrange(14)):
            pairs.setdefault(
                (rng.randrange(3 + len(pairs)), rng.randrange(3 + len(pairs))),
                3 + len(pairs),
            )
        merges = [Merge(*pair, merged) for pair, merged in pairs.items()]
        symbols = rng.choices(range(3), k=600)
        assert list(MergeTransducer(merges).transduce(symbols)) == reference_bpe_merge(
            merges, symbols
        )


def test_lookahead_follows_merge_chains_only_in_rank_order():
    chain = [Merge(3, 4, 5), Merge(2, 3, 6), Merge(1, 2, 7), Merge(0, 1, 8)]
    assert (compute_lookahead(chain), compute_lookahead(chain[::-1])) == (4, 1)
    with pytest.raises(ValueError, match="before it is made"):
        compute_lookahead([Merge(2, 0, 3), Merge(0, 1, 2)])


def test_transducer_emits_tokens_from_unbounded_input():
    assert (
        list(islice(MergeTransducer([Merge(0, 1, 2)]).transduce(cycle([0, 1])), 1000))
        == [2] * 1000
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
def test_encode_and_decode_match_reference_tokenizer(machines, text):
    encoder, decoder, reference = machines
    ids = encoder.encode(text).tolist()
    assert ids == reference.encode(text, add_special_tokens=False).ids
    assert decoder.feed(ids) + decoder.finish() == reference.decode(
        ids, skip_special_tokens=False
    )


def test_chunking_long_text_does_not_change_tokens(machines):
    encoder, _, reference = machines
    text = "".join(random.Random(0).choices(FRAGMENTS[:-1], k=60_000))
    assert encoder.encode(text).tolist() == reference.encode(text).ids


def test_latin_and_cyrillic_tokenization_matches_reference(machines):
    encoder, _, reference = machines
    for char in map(chr, [*range(0x500), *range(0x2000, 0x2030)]):
        text = f"a{char}b {char}{char}1{char} !{char}"
        assert encoder.encode(text).tolist() == reference.encode(text).ids, text


def test_incremental_decode_matches_reference_for_invalid_sequences(machines):
    _, decoder, reference = machines
    ids = random.Random(0).choices([*range(400), 10**6], k=3000)
    text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.finish()
    assert text == reference.decode(ids, skip_special_tokens=False)


def test_round_trip_handles_edge_case_rows_and_very_long_word(spark):
    path = vocabulary_path("word_bpe_49k.json")
    long_word = "".join(random.Random(0).choices("etaoinsh", k=30_000))
    rows = [
        (None, "No id"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_word),
        (5, generate_text(0, 50_000)),
        *[(6, "Twice")] * 2,
    ]
    reference = Tokenizer.from_file(path)
    expected_ids = [reference.encode(text or "").ids for _, text in rows]
    result = collect_dicts(round_trip(documents(spark, rows), path).orderBy("doc_id"))
    assert [row["token_ids"] for row in result] == expected_ids
    assert [row["decoded"] for row in result] == reference.decode_batch(expected_ids)
    assert round_trip(documents(spark, []), path).count() == 0


def test_decoding_restores_text(spark):
    docs_df = documents(spark, [(1, " Déjà  vu 😀")])
    lossless_path, lossy_path = map(
        vocabulary_path, ("byte_bpe_50k.json", "word_bpe_49k.json")
    )
    assert values(
        decode_tokens(encode_texts(docs_df, lossless_path), lossless_path), "decoded"
    ) == [" Déjà  vu 😀"]
    assert values(round_trip(docs_df, lossy_path, readable=True), "decoded") == [
        "déjà vu 😀 "
    ]
    invalid_df = make_df(
        spark, "doc_id long, token_ids array<int>", [(1, None), (2, [None, -1])]
    )
    assert values(decode_tokens(invalid_df, lossless_path), "decoded") == ["", ""]
