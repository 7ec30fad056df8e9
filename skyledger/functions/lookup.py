"""Column expressions for lookups in small static mappings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up each key in ``mapping``, returning null for missing keys."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col, key)
