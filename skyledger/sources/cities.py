"""The built-in city registry. It can be replaced by any table with the same schema."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import CITY_REGISTRY

# Cities supported out of the box, as (name, latitude, longitude) with coordinates in degrees.
BUILT_IN_CITIES = (
    ("London", 51.5074, -0.1278),
    ("New York", 40.7128, -74.0060),
    ("Tokyo", 35.6895, 139.6917),
    ("Mumbai", 19.0760, 72.8777),
    ("Sydney", -33.8688, 151.2093),
    ("Paris", 48.8566, 2.3522),
    ("Dubai", 25.2048, 55.2708),
    ("Singapore", 1.3521, 103.8198),
    ("Chennai", 12.9856, 80.2614),
    ("Salem", 11.6643, 78.1460),
    ("Delhi", 28.6139, 77.2090),
)

# Cities to fetch when a run does not specify any.
DEFAULT_CITIES = "London,New York,Tokyo"


def build_default_registry(spark: SparkSession) -> DataFrame:
    """Create a registry DataFrame from the built-in cities."""
    return spark.createDataFrame(BUILT_IN_CITIES, CITY_REGISTRY)
