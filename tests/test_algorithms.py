"""Test the general-purpose operators against brute-force reference implementations."""

import math
import random
from itertools import combinations, product

import pytest

from skyledger.operators.components import with_connected_component
from skyledger.operators.proximity import find_linked_cells, with_grid_cell
from skyledger.operators.ranking import dense_rank_descending
from skyledger.operators.spelling import suggest_closest_names
from skyledger.operators.weather.places import cluster_fetch_areas
from tests.builders import make_df, place, table, values


def group_by_label(labelled_members):
    groups = {}
    for member, label in labelled_members:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


def brute_force_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return set(components.values())


def haversine_km(point1, point2):
    (lat1, lon1), (lat2, lon2) = map(math.radians, point1), map(math.radians, point2)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    haversine = math.sin((lat2 - lat1) / 2) ** 2 + lon_term
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


def test_connected_components_match_brute_force_with_small_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(1)
    nodes = [f"n{number}" for number in rng.sample(range(500), 500)]
    chain = list(zip(nodes[:200], nodes[1:200]))
    star = [(nodes[200], leaf) for leaf in nodes[200:350]]
    edges = chain + star + [tuple(rng.choices(nodes[350:], k=2)) for _ in range(70)]
    components_df = with_connected_component(
        make_df(spark, "node string", [(node,) for node in nodes]),
        "node",
        make_df(spark, "a string, b string", edges),
        1,
    )
    assert group_by_label(
        values(components_df, "node", "component")
    ) == brute_force_components(nodes, edges)


@pytest.mark.parametrize("comparisons_per_pair", [4, 1024])
def test_linked_cells_match_brute_force(spark, comparisons_per_pair):
    rng = random.Random(2)
    points = [(rng.uniform(45, 45.12), rng.uniform(7, 7.15)) for _ in range(250)]
    points += [
        (rng.uniform(-0.05, 0.05), rng.choice([-1, 1]) * rng.uniform(179.9, 180))
        for _ in range(60)
    ]
    points += [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points_df = with_grid_cell(
        make_df(spark, "latitude double, longitude double", points), 5
    )
    expected = {
        frozenset([left[0], right[0]])
        for left, right in combinations(
            values(points_df, "cell", "latitude", "longitude"), 2
        )
        if left[0] != right[0] and haversine_km(left[1:], right[1:]) <= 5
    }
    assert (
        set(
            map(
                frozenset, values(find_linked_cells(points_df, 5, comparisons_per_pair))
            )
        )
        == expected
    )


def test_fetch_areas_group_neighbours_transitively(spark):
    rng = random.Random(3)
    points = {
        f"c{i:03}": (rng.uniform(10, 10.7), rng.uniform(20, 20.7)) for i in range(300)
    }
    edges = [
        pair
        for pair in combinations(points, 2)
        if haversine_km(*map(points.get, pair)) <= 5
    ]
    expected = sorted(
        (city, min(area), len(area))
        for area in brute_force_components(points, edges)
        for city in area
    )
    registry_df = table(
        spark, "city_registry", [place(city, *point) for city, point in points.items()]
    )
    assert values(cluster_fetch_areas(registry_df)) == expected


def test_dense_clusters_just_beyond_radius_stay_separate_without_pairwise_comparison(
    spark,
):
    cities_df = spark.range(200_000).selectExpr(
        "string(id) AS city", "id % 2 * 0.0451D AS latitude", "id * 1e-7 AS longitude"
    )
    assert values(
        cluster_fetch_areas(cities_df).select("area", "area_size").distinct()
    ) == [("0", 100_000), ("1", 100_000)]


def test_suggests_closest_known_name_by_edit_distance(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aÉ😀", repeat=length)
    ]
    known_names = random.Random(4).sample([word.swapcase() for word in words], 9)
    expected = []
    for word in words:
        distance, name = min(
            (edit_distance(word.lower(), name.lower()), name) for name in known_names
        )
        if distance <= 1:
            expected.append((word, name))
    input_df, known_df = (
        make_df(spark, "name string", [(name,) for name in names])
        for names in (words + ["x" * 100_000], known_names)
    )
    assert values(suggest_closest_names(input_df, known_df)) == sorted(expected)


def test_bucketed_dense_rank_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice("ab"),
            rng.choice([10.0, 0.0, round(rng.gauss(0, 0.01), 4), rng.gauss(0, 1e6)]),
        )
        for _ in range(600)
    ]
    scores = {
        group: [score for row_group, score in rows if row_group == group]
        for group in "ab"
    }
    expected = [
        (
            group,
            score,
            1 + len({s for s in scores[group] if s > score}),
            len(scores[group]),
        )
        for group, score in rows
    ]
    ranked_df = dense_rank_descending(
        make_df(spark, "peer string, score double", rows), ["peer"], "score"
    )
    assert values(ranked_df) == sorted(expected)
