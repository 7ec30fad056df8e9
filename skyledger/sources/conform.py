"""Schema enforcement on write: new columns are allowed, but type changes and nulls in required columns are not."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructField, StructType


class SchemaError(ValueError):
    """Raised when a batch is incompatible with the target table's schema."""


def find_new_fields(df: DataFrame, schema: StructType) -> list[StructField]:
    """Return the fields of ``df`` not in ``schema``, made nullable because existing rows have no value for them."""
    existing_names = {name.lower() for name in schema.names}
    return [
        StructField(field.name, field.dataType)
        for field in df.schema
        if field.name.lower() not in existing_names
    ]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and in schema order, filling missing nullable columns with null.

    A type mismatch or missing required column raises ``SchemaError`` immediately. A null in a required
    column fails the write job before it commits anything.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }

    def conform_column(field: StructField) -> Column:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None and field.nullable:
            return lit(None).cast(field.dataType)
        if actual_type != expected_type:
            raise SchemaError(
                f"column {field.name} must be {expected_type} but is {actual_type or 'absent'}"
            )
        if field.nullable:
            return col(field.name)
        return coalesce(
            field.name, raise_error(f"required column {field.name} is null")
        )

    return df.select(*(conform_column(field).alias(field.name) for field in schema))
