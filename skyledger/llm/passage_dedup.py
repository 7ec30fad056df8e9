"""Deduplicate passages across documents using a sparse suffix array.

1. Count the seeds of all sampled suffixes. A seed that occurs in only one document cannot start a match.
2. Partition the remaining suffixes by seed and sort them by their words within each task. Comparing adjacent
   suffixes and extending matches in both directions finds every repeated passage (``sparse_suffixes``).
3. Salt any seed with too many suffixes for one task into slices. The first document containing a passage in each
   slice is then compared with those of the other slices, so no match is missed.
4. Merge each document's passages into spans and remove those that also occur in an earlier document.

Seeds are compared by 64-bit hashes, and all other words by per-word 32-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from skyledger.llm.arrays import (
    split_to_list_array,
    arrays_to_list_array,
    ranges,
    run_start_mask,
    split_batches_by_size,
    iter_values,
    rebatch_by_key,
)
from skyledger.llm.documents import (
    ASCII_WHITESPACE,
    id_from_row_key,
    row_key,
    text_or_empty,
)
from skyledger.llm.sparse_suffixes import SuffixSampler, group_equal_passages
from skyledger.llm.words import hash_words
from skyledger.operators.shaping import join_skewed_aggregate
from skyledger.sources.scratch import materialize

_ROW_KEY_SCHEMA = "row_key struct<id: long, hash: long>"
_SPAN_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("words", pa.int64()),
        ("removed", pa.bool_()),
    ]
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, suffixes_per_slice: int = 1000
) -> DataFrame:
    """Find every passage of at least ``min_words`` words shared between documents and keep it only in the first.

    Words are split on ASCII whitespace and compared exactly. Documents are ordered by id with nulls last, and
    different texts with the same id are ordered by hash. Duplicate rows count as one document, and passages that
    repeat only within a single document are kept.

    Returns one row per input row: ``doc_id``, ``spans``, ``repeated_words``, ``removed_words`` and the ``text``
    without the removed spans and their trailing whitespace. A span is (start, end, words, removed), with end-exclusive
    code-point offsets into the original text. Null text is treated as empty, long texts are not truncated, and empty
    input returns an empty result. ``suffixes_per_slice`` bounds task memory and does not affect the result.
    """
    sampler = SuffixSampler(min_words)
    texts = docs.select(
        row_key().alias("row_key"), text_or_empty().cast("binary").alias("text")
    )

    suffixes = texts.join(
        _find_shared_seeds(texts, sampler, suffixes_per_slice), "row_key"
    ).mapInArrow(
        partial(_extract_suffixes, sampler=sampler),
        f"{_ROW_KEY_SCHEMA}, seed long, slices long, position long, before array<int>, after array<int>",
    )
    salt = pmod(xxhash64("row_key", "position"), col("slices"))
    matches = (
        suffixes.withColumn("group", xxhash64("seed", salt))
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_compare_suffixes, sampler=sampler),
            f"{_ROW_KEY_SCHEMA}, position long, repeated long, removed long, passage long",
        )
    )
    matches_by_doc = (
        _resolve_cross_slice_matches(matches)
        .groupBy("row_key")
        .agg(collect_list(array("position", "repeated", "removed")).alias("marks"))
    )
    cleaned = texts.join(matches_by_doc, "row_key", "left").mapInArrow(
        partial(_remove_spans_from_batches, sampler=sampler),
        f"{_ROW_KEY_SCHEMA}, text string, spans array<struct<start: long, end: long, words: long, removed: boolean>>",
    )

    def sum_span_words(spans: Column) -> Column:
        return aggregate(
            spans, lit(0).cast("long"), lambda total, span: total + span["words"]
        )

    return cleaned.select(
        id_from_row_key(col("row_key")).alias("doc_id"),
        "spans",
        sum_span_words(col("spans")).alias("repeated_words"),
        sum_span_words(F.filter("spans", lambda span: span["removed"])).alias(
            "removed_words"
        ),
        "text",
    )


def _find_shared_seeds(
    texts: DataFrame, sampler: SuffixSampler, suffixes_per_slice: int
) -> DataFrame:
    """Return ``shared`` per document: sorted (seed, slice count) pairs for seeds that also occur in another document."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            seeds = [
                sampler.sample(hash_words(text))[0]
                for text in iter_values(batch["text"])
            ]
            yield pa.record_batch(
                {"row_key": batch["row_key"], "seeds": arrays_to_list_array(seeds)}
            )

    doc_seeds = materialize(
        texts.mapInArrow(extract_seeds, f"{_ROW_KEY_SCHEMA}, seeds array<long>"),
        "seeds",
    )
    num_slices = ceil(count("*") / suffixes_per_slice)
    shared_seeds = (
        doc_seeds.select(
            col("row_key.hash").alias("holder"), explode("seeds").alias("seed")
        )
        .groupBy("seed")
        .agg(when(F.min("holder") < F.max("holder"), num_slices).alias("slices"))
        .dropna()
    )
    seeds = doc_seeds.select("row_key", explode(array_distinct("seeds")).alias("seed"))
    return (
        join_skewed_aggregate(seeds, shared_seeds, ["seed"])
        .groupBy("row_key")
        .agg(sort_array(collect_set(array("seed", "slices"))).alias("shared"))
    )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], sampler: SuffixSampler
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes that have a shared seed, with their left and right context as non-zero word hashes."""
    prev_key = None
    for batch in split_batches_by_size(batches, "text"):
        suffixes, before, after = [], [], []
        for row_index, (key, text, shared) in enumerate(
            zip(iter_values(batch["row_key"]), batch["text"], batch["shared"])
        ):
            if key == prev_key:
                continue
            prev_key = key
            word_hashes = hash_words(text.as_py())
            shared_seeds, slices = shared.values.flatten().to_numpy().reshape(-1, 2).T
            sampled = np.stack(sampler.sample(word_hashes))
            seed_index = np.searchsorted(shared_seeds[:-1], sampled[0])
            is_shared = shared_seeds[seed_index] == sampled[0]
            seed, position, first_start, last_start = sampled[:, is_shared]

            seed_end = position + sampler.seed_words
            short_hashes = (word_hashes >> 32).astype(np.int32) | 1
            before_lengths = position - first_start
            after_lengths = last_start + sampler.min_words - seed_end
            before.append(
                short_hashes[::-1][ranges(len(word_hashes) - position, before_lengths)]
            )
            after.append(short_hashes[ranges(seed_end, after_lengths)])
            suffixes.append(
                np.stack(
                    [
                        np.full(len(seed), row_index),
                        seed,
                        slices[seed_index[is_shared]],
                        position,
                        before_lengths,
                        after_lengths,
                    ]
                )
            )
        if suffixes:
            row_indices, seed, slices, position, before_lengths, after_lengths = (
                np.hstack(suffixes)
            )
            columns = {
                "row_key": batch["row_key"].take(row_indices),
                "seed": seed,
                "slices": slices,
                "position": position,
            }
            columns["before"] = split_to_list_array(
                np.concatenate(before), before_lengths
            )
            columns["after"] = split_to_list_array(np.concatenate(after), after_lengths)
            yield pa.record_batch(columns)


def _pad_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(lists), width), np.int32)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix


def _compare_suffixes(
    batches: Iterator[pa.RecordBatch], sampler: SuffixSampler
) -> Iterator[pa.RecordBatch]:
    """Yield matches as bitmasks, where bit i represents the passage that starts i words before the suffix.

    Rows with a ``passage`` hash are candidates that must still be checked against the seed's other slices.
    """
    for batch in rebatch_by_key(batches, "group"):
        before, after = (
            _pad_to_matrix(batch[side], sampler.offsets - 1)
            for side in ("before", "after")
        )
        seeds = batch["seed"].to_numpy()
        is_sliced = batch["slices"].to_numpy() > 1
        keys = pd.DataFrame(
            {name: batch["row_key"].field(name).to_numpy() for name in ("id", "hash")}
        )
        doc_ranks = keys.groupby(["id", "hash"]).ngroup().to_numpy()
        locations = batch.select(["row_key", "position"])
        repeated, removed = np.zeros((2, len(batch)), np.int64)
        group_ids = np.cumsum(run_start_mask(batch["group"].to_numpy()))

        for offset, suffixes, passage_ids in group_equal_passages(
            group_ids, before, after
        ):
            suffix_docs = doc_ranks[suffixes]
            first_doc = np.full(len(suffixes), len(batch))
            last_doc = np.zeros(len(suffixes), np.int64)
            np.minimum.at(first_doc, passage_ids, suffix_docs)
            np.maximum.at(last_doc, passage_ids, suffix_docs)
            repeated[suffixes[first_doc[passage_ids] < last_doc[passage_ids]]] |= (
                1 << offset
            )
            removed[suffixes[first_doc[passage_ids] < suffix_docs]] |= 1 << offset
            candidates = suffixes[
                is_sliced[suffixes] & (first_doc[passage_ids] == suffix_docs)
            ]
            if len(candidates):
                offset_mask = np.full(len(candidates), 1 << offset)
                hashes = sampler.passage_hashes(
                    seeds[candidates], before[candidates], after[candidates], offset
                )
                yield _build_match_batch(
                    locations.take(candidates),
                    offset_mask,
                    offset_mask,
                    pa.array(hashes),
                )
        matched = np.flatnonzero(repeated)
        yield _build_match_batch(
            locations.take(matched),
            repeated[matched],
            removed[matched],
            pa.nulls(len(matched), pa.int64()),
        )


def _build_match_batch(
    locations: pa.RecordBatch,
    repeated: np.ndarray,
    removed: np.ndarray,
    passage_hashes: pa.Array,
) -> pa.RecordBatch:
    names = [*locations.column_names, "repeated", "removed", "passage"]
    return pa.record_batch(
        [*locations.columns, repeated, removed, passage_hashes], names
    )


def _resolve_cross_slice_matches(matches: DataFrame) -> DataFrame:
    """Confirm candidates whose passage also occurs in another document. A passage has one candidate document per slice."""
    is_final = col("passage").isNull()
    passage_window = Window.partitionBy(is_final, coalesce("passage", "row_key.hash"))
    first_key = F.min("row_key").over(passage_window)
    last_key = F.max("row_key").over(passage_window)
    return matches.select(
        "row_key",
        "position",
        when(is_final | (first_key < last_key), col("repeated")).alias("repeated"),
        when(is_final | (first_key < col("row_key")), col("removed"))
        .otherwise(0)
        .alias("removed"),
    ).dropna(subset="repeated")


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch], sampler: SuffixSampler
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        results = [
            (
                _remove_spans(
                    text.decode(), matches.values.flatten().to_numpy(), sampler
                )
                if matches.is_valid
                else (text, [])
            )
            for text, matches in zip(iter_values(batch["text"]), batch["marks"])
        ]
        texts, spans = zip(*results)
        columns = [
            batch["row_key"],
            pa.array(texts, pa.string()),
            pa.array(spans, pa.list_(_SPAN_TYPE)),
        ]
        yield pa.record_batch(columns, ["row_key", "text", "spans"])


def _remove_spans(
    text: str, matches: np.ndarray, sampler: SuffixSampler
) -> tuple[str, list[tuple]]:
    is_space = np.isin(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"),
        list(ASCII_WHITESPACE.encode()),
        kind="sort",
    )
    word_starts, word_ends = (
        np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    )
    position, *masks = matches.reshape(-1, 3).T

    # A word's state is 1 if it is repeated but kept, and 2 if it is removed.
    state = np.zeros(len(word_starts) + 1, np.int8)
    for mask in masks:
        suffix, offset = np.nonzero(mask[:, None] >> np.arange(sampler.offsets) & 1)
        cumulative_starts = np.cumsum(
            np.bincount(position[suffix] - offset, minlength=len(state))
        )
        state += cumulative_starts > np.concatenate(
            [
                np.zeros(sampler.min_words, np.int64),
                cumulative_starts[: -sampler.min_words],
            ]
        )

    run_bounds = np.flatnonzero(run_start_mask(state)).tolist()
    spans, kept_parts, cursor = [], [], 0
    for start, stop in zip(run_bounds, run_bounds[1:]):
        if state[start]:
            spans.append(
                (
                    int(word_starts[start]),
                    int(word_ends[stop - 1]),
                    stop - start,
                    bool(state[start] == 2),
                )
            )
        if state[start] == 2:
            kept_parts.append(text[cursor : word_starts[start]])
            cursor = word_starts[stop] if stop < len(word_starts) else len(text)
    return "".join(kept_parts) + text[cursor:], spans
