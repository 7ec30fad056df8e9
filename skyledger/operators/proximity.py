"""Grid-based radius search that avoids all-pairs comparisons in dense areas.

Space is partitioned into cubic cells small enough that any two points in a cell are within the radius.
Each cell then acts as a single graph node, so the problem reduces to finding neighbouring cells with at
least one pair of points in range. Bounding boxes and one sample point per cell resolve most cell pairs.
Sparse pairs are compared point by point, and dense pairs are subdivided until one of those cases applies.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    arc_to_chord_km,
    is_valid_coordinate,
    to_cartesian_km,
)
from skyledger.sources.scratch import checkpointed

_AXES = ("x", "y", "z")
# The radius in cell widths: just over a cell's diagonal.
_RADIUS_IN_CELLS = 1.75
# Offsets to cells that may be in range. Only lexicographically positive ones are kept, so each pair appears once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]
# After this many subdivisions, the points in a box differ only by rounding error and few of them are distinct.
_MAX_DEPTH = 40


def with_grid_cell(
    locations_df: DataFrame, radius_km: float, layer: Column | None = None
) -> DataFrame:
    """Keep the locations with a valid ``latitude`` and ``longitude`` and add their grid ``cell`` ID.

    Locations in different layers, such as different days, never share a cell or get linked.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    position = to_cartesian_km(latitude, longitude)
    point = struct(
        *((position[axis] / _cell_size_km(radius_km)).alias(axis) for axis in _AXES)
    )
    return (
        locations_df.filter(is_valid_coordinate(latitude, longitude))
        .withColumns(
            {
                "layer": (lit("") if layer is None else layer).cast("string"),
                "point": point,
            }
        )
        .withColumn("cell", _name(_box(0)))
    )


def find_linked_cells(
    gridded_df: DataFrame, radius_km: float, max_comparisons: int = 1024
) -> DataFrame:
    """Find the cell pairs (a, b) from ``with_grid_cell`` that contain two locations at most ``radius_km`` apart.

    ``max_comparisons`` only controls when a pair of boxes is subdivided instead of compared point by
    point; the result is exact for any value.
    """
    points_df = gridded_df.select("layer", "point")
    pairs_df = _pair_neighbouring_cells(_summarize_boxes(points_df, 0), radius_km)
    edge_dfs = []
    for depth in range(_MAX_DEPTH + 1):
        if depth == _MAX_DEPTH:
            points_df = points_df.distinct()
            max_comparisons = math.inf
        classified_df = checkpointed(_classify_box_pairs(pairs_df, max_comparisons))
        new_edges_df = _find_close_pairs(classified_df, points_df, depth)
        dense_pairs_df = classified_df.filter(col("verdict") == "crowded")
        if dense_pairs_df.isEmpty():
            edge_dfs.append(new_edges_df)
            break
        edge_dfs.append(checkpointed(new_edges_df.distinct()))
        pairs_df = _subdivide_box_pairs(
            dense_pairs_df.join(edge_dfs[-1], ["a", "b"], "left_anti"), points_df, depth
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _cell_size_km(radius_km: float) -> float:
    return arc_to_chord_km(radius_km) / _RADIUS_IN_CELLS


def _box(depth: int) -> Column:
    """Return the index of the box containing a row's point after ``depth`` subdivisions of the grid."""
    return struct(
        "layer", *(floor(col(f"point.{axis}") * 2**depth).alias(axis) for axis in _AXES)
    )


def _name(box: Column) -> Column:
    return concat_ws(":", *(box[axis] for axis in _AXES), box["layer"])


def _vector_norm(vector: list[Column]) -> Column:
    return sqrt(sum(component * component for component in vector))


def _is_within_radius(left_col: str, right_col: str) -> Column:
    return (
        _vector_norm(
            [col(f"{left_col}.{axis}") - col(f"{right_col}.{axis}") for axis in _AXES]
        )
        <= _RADIUS_IN_CELLS
    )


def _summarize_boxes(
    points_df: DataFrame, depth: int, *extra_keys: Column
) -> DataFrame:
    """Return one row per non-empty box, with a ``summary`` of its point count, sample point and bounds."""
    low, high = (
        struct(*(agg_fn(f"point.{axis}").alias(axis) for axis in _AXES))
        for agg_fn in (F.min, F.max)
    )
    summary = struct(
        "box",
        count("*").alias("size"),
        F.min("point").alias("sample"),
        low.alias("low"),
        high.alias("high"),
    )
    return (
        points_df.withColumn("box", _box(depth))
        .groupBy("box", *extra_keys)
        .agg(summary.alias("summary"))
    )


def _pair_neighbouring_cells(cells_df: DataFrame, radius_km: float) -> DataFrame:
    offsets = from_json(
        lit(str([list(offset) for offset in _NEIGHBOUR_OFFSETS])), "array<array<int>>"
    )
    neighbour = {
        axis: col(f"box.{axis}") + col("step")[i] for i, axis in enumerate(_AXES)
    }
    altitude = _vector_norm(
        [index + 0.5 for index in neighbour.values()]
    ) - EARTH_RADIUS_KM / _cell_size_km(radius_km)
    return (
        cells_df.withColumn("step", explode(offsets))
        .filter(F.abs(altitude) <= math.sqrt(3) / 2 + 1e-6)
        .select(
            col("summary").alias("one"),
            struct(
                "box.layer", *(index.alias(axis) for axis, index in neighbour.items())
            ).alias("box"),
        )
        .join(cells_df.withColumnRenamed("summary", "other"), "box")
        .select(
            _name(col("one.box")).alias("a"),
            _name(col("other.box")).alias("b"),
            "one",
            "other",
        )
    )


def _classify_box_pairs(pairs_df: DataFrame, max_comparisons: int) -> DataFrame:
    """Prune box pairs that are out of range and classify the rest as 'linked', 'sparse' or 'crowded'."""
    left, right = col("one"), col("other")
    axis_gaps = [
        greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            lit(0.0),
        )
        for axis in _AXES
    ]
    classification = (
        when(_is_within_radius("one.sample", "other.sample"), "linked")
        .when(left["size"].cast("double") * right["size"] <= max_comparisons, "sparse")
        .otherwise("crowded")
    )
    return pairs_df.filter(_vector_norm(axis_gaps) <= _RADIUS_IN_CELLS).select(
        "a",
        "b",
        left["box"].alias("one_box"),
        right["box"].alias("other_box"),
        classification.alias("verdict"),
    )


def _find_close_pairs(
    classified_df: DataFrame, points_df: DataFrame, depth: int
) -> DataFrame:
    candidates_df = classified_df.filter(col("verdict") == "sparse")
    for side in ("one", "other"):
        box_points_df = points_df.select(
            _box(depth).alias(f"{side}_box"), col("point").alias(side)
        )
        candidates_df = candidates_df.join(box_points_df, f"{side}_box")
    linked_df = classified_df.filter(col("verdict") == "linked").select("a", "b")
    return linked_df.unionByName(
        candidates_df.filter(_is_within_radius("one", "other")).select("a", "b")
    )


def _subdivide_box_pairs(
    pairs_df: DataFrame, points_df: DataFrame, depth: int
) -> DataFrame:
    child_boxes_df = _summarize_boxes(points_df, depth + 1, _box(depth).alias("parent"))
    for side in ("one", "other"):
        side_boxes_df = child_boxes_df.select(
            col("parent").alias(f"{side}_box"), col("summary").alias(side)
        )
        pairs_df = pairs_df.join(side_boxes_df, f"{side}_box")
    return pairs_df.select("a", "b", "one", "other")
