"""Exact deduplication by deterministic block naming, using only DataFrame operations.

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id (its ``name``). Adjacent
ids are paired and the pairs are assigned ids in the same way, level by level, until each text has a single id (Karp,
Miller and Rosenberg, "Rapid identification of repeated patterns", 1972). Two texts end with the same level and id
if and only if they are equal: hashes are used only for bucketing values, never for comparing them.

The text is shuffled once. Each later level shuffles two integers per pair and has about half as many rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    greatest,
    inline,
    length,
    lit,
    pmod,
    replace,
    row_number,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from skyledger.functions.parsing import evaluate_once
from skyledger.llm.documents import (
    ASCII_WHITESPACE,
    id_from_row_key,
    filter_kept_rows,
    row_key,
    text_or_empty,
)
from skyledger.operators.shaping import join_skewed_aggregate
from skyledger.sources.scratch import materialize

_SORT_BUCKETS = 1 << 20

# Hot keys are detected by sampling and assigned ids separately, so that their rows do not all land in one task.
# This only mitigates skew and has no effect on which texts compare equal.
_SAMPLE_FRACTION = 0.01
_HOT_KEY_MIN_SAMPLE_COUNT = 4
_MAX_HOT_KEYS = 32_768


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace characters from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, text)


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), block_bytes: int = 1024
) -> DataFrame:
    """Group the documents whose texts are identical after removing whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``row_key`` and the pass-through
    columns listed in ``carry``. Each group keeps the longest original text, breaking ties by smallest id, nulls
    last. Null, empty and blank texts form one group. Duplicate rows each count towards ``group_size`` and share the
    same ``kept`` value. Texts of any length are compared in full, and empty input gives an empty result.
    """
    content_ids = materialize(
        _compute_content_ids(docs, carry, block_bytes), "identities"
    )
    keep_order = struct((-col("facts.length")).alias("shortness"), "row_key")
    groups = content_ids.groupBy("level", "name").agg(
        count("*").alias("group_size"), F.min(keep_order)["row_key"].alias("keep_key")
    )
    return join_skewed_aggregate(content_ids, groups, ["level", "name"]).select(
        "facts.row.doc_id",
        id_from_row_key(col("keep_key")).alias("keep_id"),
        "group_size",
        (col("row_key") == col("keep_key")).alias("kept"),
        "row_key",
        *(col("facts.row")[name].alias(name) for name in carry),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Deduplicate ``docs``, returning one full row per group found by ``find_exact_duplicates``."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, block_bytes=block_bytes))


def _compute_content_ids(
    docs: DataFrame, carry: Sequence[str], block_bytes: int
) -> DataFrame:
    """Return each row's key, its metadata (``facts``) and the (``level``, ``name``) pair that identifies its text."""
    sample = _split_into_blocks(docs.sample(_SAMPLE_FRACTION, seed=0), (), block_bytes)
    block_ids = materialize(
        _named(_split_into_blocks(docs, carry, block_bytes), sample), "block-names"
    )
    first_blocks = block_ids.filter(col("place") == 0)
    max_blocks = first_blocks.agg(F.max("width")).first()[0] or 1

    roots_by_level = []
    for level in range(1, (max_blocks - 1).bit_length() + 1):
        pairs = _pair_adjacent_blocks(block_ids)
        sample = pairs.filter(
            pmod(col("row_key.hash"), lit(round(1 / _SAMPLE_FRACTION))) == 0
        )
        block_ids = materialize(_named(pairs, sample), "pair-names")
        roots_by_level.append(
            block_ids.filter(col("width") == 1).select(
                "row_key", lit(level).alias("level"), "name"
            )
        )

    single_block_docs = first_blocks.filter(col("width") == 1).select(
        "row_key", "facts", lit(0).alias("level"), "name"
    )
    if not roots_by_level:
        return single_block_docs
    multi_block_docs = first_blocks.filter(col("width") > 1).select("row_key", "facts")
    return single_block_docs.unionByName(
        multi_block_docs.join(reduce(DataFrame.union, roots_by_level), "row_key")
    )


def _split_into_blocks(
    docs: DataFrame, carry: Sequence[str], block_bytes: int
) -> DataFrame:
    """Explode texts into blocks with an index (``place``) and count (``width``). Empty text gives one empty block."""

    def split_bytes(data: Column) -> Column:
        num_blocks = greatest(ceil(length(data) / block_bytes), lit(1)).cast("int")

        def build_block(index: Column) -> Column:
            value = substring(data, index * block_bytes + 1, block_bytes)
            return struct(
                index.alias("place"), num_blocks.alias("width"), value.alias("value")
            )

        return transform(sequence(lit(0), num_blocks - 1), build_block)

    texts = docs.select(
        row_key().alias("row_key"),
        struct(
            length(text_or_empty()).alias("length"),
            struct("doc_id", *carry).alias("row"),
        ).alias("facts"),
        remove_whitespace(text_or_empty()).cast("binary").alias("data"),
    )
    blocks = texts.select(
        "row_key", "facts", inline(evaluate_once(col("data"), split_bytes))
    )
    return blocks.withColumn("facts", when(col("place") == 0, col("facts")))


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to build the next level of each multi-block text. A trailing odd id is paired with null."""
    is_left = col("place") % 2 == 0
    pair = struct(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
    )
    return (
        block_ids.filter(col("width") > 1)
        .groupBy(
            "row_key",
            shiftright("place", 1).alias("half"),
            shiftright(col("width") + 1, 1).alias("width"),
        )
        .agg(pair.alias("value"))
        .withColumnRenamed("half", "place")
    )


def _named(items: DataFrame, sample: DataFrame) -> DataFrame:
    """Dictionary-encode ``value`` as a collision-free integer id in the ``name`` column.

    A hot key's id is its negated rank among the hot keys. Any other value's id is derived from its hash bucket
    and its dense rank within that bucket.
    """
    counts = sample.groupBy("value").count()
    # At most _MAX_HOT_KEYS values can reach this count, which bounds the size of the broadcast.
    min_hot_count = counts.agg(
        greatest(F.sum("count") / _MAX_HOT_KEYS, lit(_HOT_KEY_MIN_SAMPLE_COUNT))
    ).scalar()
    hot_key_id = -row_number().over(Window.orderBy("value"))
    hot_keys = counts.filter(col("count") >= min_hot_count).select(
        "value", hot_key_id.alias("name")
    )
    needs_id = col("name").isNull()
    bucket_hash = when(needs_id, xxhash64("value")).otherwise(
        xxhash64("row_key", "place")
    )
    bucketed = items.join(broadcast(hot_keys), "value", "left").withColumns(
        {
            "bucket": pmod(bucket_hash, lit(_SORT_BUCKETS)),
            "value": when(needs_id, col("value")),
        }
    )
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
    value_id = coalesce("name", rank * _SORT_BUCKETS + col("bucket"))
    return bucketed.withColumn("name", value_id).drop("value", "bucket")
