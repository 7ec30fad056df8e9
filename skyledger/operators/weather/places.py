"""City coordinate validation and spatial clustering of neighbouring cities and their weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lead, struct, when

from skyledger.functions.exact import exact_sum
from skyledger.functions.geo import coordinate_error, distance_km, is_valid_coordinate
from skyledger.functions.weather import last_run_date, plausible_or_null
from skyledger.operators.components import with_connected_component
from skyledger.operators.proximity import find_linked_cells, with_grid_cell
from skyledger.operators.shaping import join_skewed_aggregate
from skyledger.operators.weather.history import deduplicate_readings
from skyledger.operators.weather.reports import aggregate_by_city_day
from skyledger.sources.scratch import checkpointed


def validate_registry(registry: DataFrame) -> DataFrame:
    """Add a ``valid`` flag for each city's coordinates and any error as ``problem``. Coordinates are not corrected."""
    error = coordinate_error(col("latitude"), col("longitude"))
    return registry.withColumns({"valid": error.isNull(), "problem": error})


def coordinate_drift(
    readings: DataFrame, registry: DataFrame, threshold_km: float = 25
) -> DataFrame:
    """Compute the distance from each grid point reported by the API to its city's registered coordinates."""
    reported = col("latitude"), col("longitude")
    registered = col("registered.latitude"), col("registered.longitude")
    distance = when(
        is_valid_coordinate(*reported) & is_valid_coordinate(*registered),
        distance_km(*reported, *registered),
    )
    drift_status = (
        when(distance.isNull(), "unchecked")
        .when(distance > threshold_km, "far")
        .otherwise("near")
    )
    return (
        readings.dropna(subset=["latitude", "longitude"])
        .groupBy("city", "latitude", "longitude")
        .agg(count("*").alias("row_count"), last_run_date().alias("last_run_date"))
        .join(
            registry.select(
                "city", struct("latitude", "longitude").alias("registered")
            ),
            "city",
            "left",
        )
        .withColumns({"distance_km": distance, "verdict": drift_status})
        .drop("registered")
    )


def cluster_fetch_areas(registry: DataFrame, radius_km: float = 5) -> DataFrame:
    """Cluster cities transitively connected within ``radius_km``, naming each area after its first city by name."""
    with_cells = with_grid_cell(registry, radius_km)
    members = _with_component_origin(
        with_connected_component(
            with_cells, "cell", find_linked_cells(with_cells, radius_km)
        ),
        ["city"],
    )
    return members.select(
        "city", col("origin.city").alias("area"), col("size").alias("area_size")
    )


def aggregate_daily_rain(readings: DataFrame) -> DataFrame:
    """Sum ``rain_mm`` per city and day over deduplicated hours, excluding negative values."""
    deduplicated = deduplicate_readings(readings, "precipitation_mm")
    return aggregate_by_city_day(
        deduplicated, rain_mm=exact_sum(plausible_or_null("precipitation_mm"))
    )


def rain_systems(
    readings: DataFrame,
    registry: DataFrame,
    min_rain_mm: float = 10,
    radius_km: float = 50,
) -> DataFrame:
    """Group wet city-days into connected components, linking nearby cities on the same day and a city's consecutive days."""
    wet_days = (
        aggregate_daily_rain(readings)
        .filter(col("rain_mm") >= min_rain_mm)
        .join(registry, "city")
    )
    with_cells = checkpointed(with_grid_cell(wet_days, radius_km, layer=col("date")))
    city_window = Window.partitionBy("city").orderBy("date")
    next_day_edges = with_cells.select(
        col("cell").alias("a"),
        when(
            datediff(lead("date").over(city_window), "date") == 1,
            lead("cell").over(city_window),
        ).alias("b"),
    ).dropna()
    edges = find_linked_cells(with_cells, radius_km).unionByName(next_day_edges)
    return _with_component_origin(
        with_connected_component(with_cells, "cell", edges), ["date", "city"]
    ).select(
        "city",
        "date",
        "rain_mm",
        col("origin.date").alias("origin_date"),
        col("origin.city").alias("origin_city"),
        col("size").alias("system_size"),
    )


def _with_component_origin(
    members: DataFrame, order_columns: Sequence[str]
) -> DataFrame:
    """Add each component's ``size`` and, as ``origin``, its first member by ``order_columns``."""
    components = members.groupBy("component").agg(
        F.min(struct(*order_columns)).alias("origin"), count("*").alias("size")
    )
    return join_skewed_aggregate(members, components, ["component"])
