"""Mix sources to target weights by systematic sampling.

Within a source, the cumulative sum of expected copies, shifted by one random offset, gives each document an interval.
A document is emitted once per integer in its interval, so its expected count is rounded down or up without bias.
Documents are ordered by size, which keeps a source's deviation from its word target within its longest document's size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    ifnull,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from skyledger.llm.documents import (
    WORD_PATTERN,
    row_key,
    select_rows_by_key,
    text_or_empty,
)
from skyledger.operators.shaping import join_skewed_aggregate
from skyledger.sources.scratch import materialize

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Expected copies are fixed-point multiples of 2**-24, so that their sums do not depend on partitioning.
_FRACTION_BITS = 24
_CONTENT_COLUMNS = ("text", "source")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source in ``weights``, falling back to ``default``."""
    weight = lit(float(default))
    for name, value in weights.items():
        weight = when(col("source").eqNullSafe(name), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that cycles through ``weights``, with sources in code-point order and the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = _with_running_total(sources, lit(1), within=[], order=["source_key"])
        weight_index = ((col("running_total") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            get(lit(list(map(float, weights))), weight_index).alias("weight")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``share`` times the total word count is split across sources by weight. Each target is capped at
    ``max_copies`` times the source size. The excess is redistributed to uncapped sources, or left unused if none remain.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies``, ``taken`` (copies times size) and ``row_key``. Null is treated as a separate source. A null or
    blank text has size 0, and a source with no words has target 0 and yields no copies. Duplicate rows are sampled
    individually, and ties in size are broken by a seeded hash. Empty input returns an empty result.
    """
    nulls_last_key = struct(
        isnull("source").alias("missing"), ifnull("source", lit("")).alias("name")
    )
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            nulls_last_key.alias("source_key"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
            row_key(content=_CONTENT_COLUMNS).alias("row_key"),
        ),
        "sizes",
    )
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _with_target_words(
        materialize(weighting(sources), "sources"), share, max_copies
    )

    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    expected_copies = doc_sizes.join(
        targets.select("source_key", "source_size", "target"), "source_key"
    ).withColumns(
        {
            "expected": F.round(sampling_rate * 2**_FRACTION_BITS).cast("long"),
            "lot": xxhash64(lit(seed), "row_key"),
        }
    )
    cumulative_copies = _with_running_total(
        expected_copies, col("expected"), within=["source_key"], order=["size", "lot"]
    )

    interval_end = col("running_total") + pmod(
        xxhash64(lit(seed), "source_key"), lit(2**_FRACTION_BITS)
    )
    copies = shiftright(interval_end, _FRACTION_BITS) - shiftright(
        interval_end - col("expected"), _FRACTION_BITS
    )
    sampled_words = copies * col("size")
    return cumulative_copies.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_words.alias("taken"),
        "row_key",
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return full rows of ``docs``, each repeated as many times as ``plan_mix`` specifies. Copies keep their id."""
    plan = plan_mix(docs, weighting, share, max_copies, seed).filter(col("copies") > 0)
    return select_rows_by_key(
        docs,
        plan.groupBy("row_key").agg(F.sum("copies").alias("copies")),
        _CONTENT_COLUMNS,
    )


def _with_target_words(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    capacity = col("source_size") * max_copies
    weight = col("weight")
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = weight * words_per_weight >= capacity
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, capacity.cast("double"))
            )
        words_per_weight = (share * total_words - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _with_running_total(
    df: DataFrame, value: Column, within: list[str], order: list[str]
) -> DataFrame:
    """Add the prefix sum of ``value`` per key. Range partitions are summed separately to split hot keys across tasks."""
    partitioned = materialize(
        df.repartitionByRange(*within, *order).withColumn("part", spark_partition_id()),
        "ranges",
    )
    cumulative_total = F.sum("total").over(Window.partitionBy(*within).orderBy("part"))
    offsets = (
        partitioned.groupBy(*within, "part")
        .agg(F.sum(value).alias("total"))
        .select(*within, "part", (cumulative_total - col("total")).alias("offset"))
    )
    running_window = (
        Window.partitionBy(*within, "part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_skewed_aggregate(partitioned, offsets, [*within, "part"])
        .withColumn("running_total", col("offset") + F.sum(value).over(running_window))
        .drop("part", "offset")
    )
