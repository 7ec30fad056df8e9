import random

import pytest

from skyledger.llm.mixing import (
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.builders import collect_dicts
from tests.llm.corpus import collect_multiset, documents

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    source_sizes = {"B": 10, "a": 70, "é": 800, "￿": 0, "😀": 20, None: 100}
    rows = [
        (i, "w " * size or None, source)
        for i, (source, size) in enumerate(source_sizes.items())
    ]
    plan_rows = collect_dicts(
        plan_mix(documents(spark, rows, SCHEMA), round_robin_weights([5, 2, 1]))
    )
    assert {row["source"]: row["source_size"] for row in plan_rows} == source_sizes
    assert {row["source"]: row["target"] for row in plan_rows} == pytest.approx(
        {"B": 30, "a": 210, "é": 400, "￿": 0, "😀": 60, None: 300}
    )
    assert [row["copies"] for row in plan_rows if row["source"] in ("B", None)] == [
        3,
        3,
    ]


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, settings
):
    rng = random.Random(0)
    rows = [(i, "w\t" * rng.randrange(200), rng.choice("aaabc")) for i in range(3000)]
    rows += [rows[0], (None, "no id", "a"), (-1, "w " * 300_000, "unwanted")]
    weighting = weights_by_name({"a": 1, "b": 2, "c": 1})
    plan_df = plan_mix(documents(spark, rows, SCHEMA), weighting, share=0.5)
    plan_rows = collect_dicts(plan_df)
    assert len(plan_rows) == len(rows)
    for source in ("a", "b", "c", "unwanted"):
        source_rows = [row for row in plan_rows if row["source"] == source]
        sampling_rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert {row["copies"] for row in source_rows} <= {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
        assert (
            abs(sum(row["taken"] for row in source_rows) - source_rows[0]["target"])
            <= 200
        )

    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    repartitioned_plan_df = plan_mix(
        documents(spark, rows[::-1], SCHEMA), weighting, share=0.5
    )
    assert collect_multiset(
        repartitioned_plan_df, "doc_id", "copies"
    ) == collect_multiset(plan_df, "doc_id", "copies")


def test_upsampling_replicates_entire_rows(spark):
    docs_df = documents(
        spark, [(1, "w", "small"), (1, "w", "small"), (1, "w w", "large")], SCHEMA
    )
    mixed_df = mix_sources(docs_df, weights_by_name({"small": 1}))
    assert mixed_df.columns == docs_df.columns
    assert collect_multiset(mixed_df, "text", "source", "copies") == {
        ("w", "small", "extra"): 4
    }


def test_empty_input(spark):
    assert plan_mix(documents(spark, [], SCHEMA), round_robin_weights([1])).count() == 0
