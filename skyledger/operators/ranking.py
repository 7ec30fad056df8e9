"""Top-N selection and ranking within groups that may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    floor,
    lit,
    log1p,
    signum,
)

from skyledger.operators.shaping import join_skewed_aggregate

_BUCKETS_PER_LOG_UNIT = 256


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def greatest_row(rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the first row of each group when sorted by the ``by`` columns in descending order, nulls last."""
    return top_n_per_group(rows, keys, [desc_nulls_last(name) for name in by], 1).drop(
        "place"
    )


def rank_and_sort(
    rows: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a per-key row number, ``place``, to aggregated rows and sort them by key and ``place``.

    A single range-partitioning shuffle serves both the window and the global sort.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        rows.repartitionByRange(key)
        .withColumn("place", row_number)
        .orderBy(key, "place")
    )


def dense_rank_descending(
    rows: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Add ``rank`` (1 plus the number of distinct greater scores in the group) and ``group_size``.

    A plain window would sort an entire group in one task. Instead, scores are deduplicated and split into
    narrow buckets that are ranked independently, so the group-wide window processes only one row per bucket.
    """
    score = col(score_col)
    bucket = (signum(score) * floor(log1p(F.abs(score)) * _BUCKETS_PER_LOG_UNIT)).cast(
        "long"
    )
    scores_df = (
        rows.groupBy(*keys, score_col)
        .agg(count("*").alias("ties"))
        .withColumn("band", bucket)
    )

    group_window = Window.partitionBy(*keys)
    higher_buckets_window = group_window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets_df = (
        scores_df.groupBy(*keys, "band")
        .agg(count("*").alias("scores"), F.sum("ties").alias("members"))
        .select(
            *keys,
            "band",
            coalesce(F.sum("scores").over(higher_buckets_window), lit(0)).alias(
                "scores_above"
            ),
            F.sum("members").over(group_window).alias("group_size"),
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*keys, "band").orderBy(desc(score_col))
    )
    ranks_df = scores_df.join(buckets_df, [*keys, "band"]).select(
        *keys,
        score_col,
        (col("scores_above") + rank_in_bucket).alias("rank"),
        "group_size",
    )
    return join_skewed_aggregate(rows, ranks_df, [*keys, score_col])
