"""Turn similarity links between distinct items into a duplicate component and a keep flag for every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from skyledger.llm.documents import id_from_row_key
from skyledger.operators.components import with_connected_component
from skyledger.operators.shaping import join_skewed_aggregate
from skyledger.sources.scratch import materialize


def aggregate_distinct_items(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Group by non-null ``item``, returning ``copies`` (row count), ``first_key`` (min row key) and ``aggregates``."""
    base_aggregates = count("*").alias("copies"), F.min("row_key").alias("first_key")
    return df.dropna(subset="item").groupBy("item").agg(*base_aggregates, *aggregates)


def with_duplicate_components(
    df: DataFrame, items: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``df`` (row_key, item, ...).

    ``items`` (item, copies, first_key) holds the distinct sets or vectors. Rows with the same item are all linked to
    each other, and rows with a null item have no links. Each row of ``link_summaries`` (item, links, root) records
    that one task linked the item to ``links`` other rows and found it connected to ``root``. The summaries form a
    spanning forest with counts, so a dense cluster is never expanded into all of its pairs.
    """
    edges = link_summaries.select(col("item").alias("a"), col("root").alias("b"))
    item_counts = items.join(
        link_summaries.groupBy("item").agg(F.sum("links").alias("links")),
        "item",
        "left",
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked_items = item_counts.select(
        "item", "first_key", n_links.alias("n_links")
    ).filter(col("n_links") > 0)
    linked_items = materialize(
        with_connected_component(linked_items, "item", edges), "linked-items"
    )

    representatives = linked_items.groupBy("component").agg(
        F.min("first_key").alias("leader")
    )
    assignments = join_skewed_aggregate(
        linked_items, representatives, ["component"]
    ).select("item", "n_links", "leader")
    representative_key = coalesce("leader", "row_key")
    return df.join(assignments, "item", "left").select(
        *(name for name in df.columns if name != "item"),
        coalesce("n_links", lit(0)).alias("n_links"),
        id_from_row_key(representative_key).alias("component_id"),
        (representative_key == col("row_key")).alias("kept"),
    )
