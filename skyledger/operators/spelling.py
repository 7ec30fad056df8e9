"""Fuzzy matching of misspelled names against known names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    lower,
    overlay,
    sequence,
    struct,
    when,
)


def suggest_closest_names(input_names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return a ``suggestion`` from ``known_names`` within edit distance 1 of each distinct ``name`` in ``input_names``.

    Matching is case-insensitive. Candidates rank by edit distance, then code point order. Unmatched names are omitted.

    Two strings are within edit distance 1 if and only if they become equal after deleting at most one
    character from each at the same position. That makes the search an equi-join on (position, remainder).
    Known names are first reduced to the best one per join key, so the join never fans out.
    """
    length = F.length(lower("name"))
    matchable_lengths = known_names.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    matchable_names = input_names.withColumn("length", length).join(
        matchable_lengths, "length", "left_semi"
    )

    best_per_key = (
        _generate_deletion_variants(known_names)
        .groupBy("position", "remainder")
        .agg(F.min("name").alias("suggestion"))
    )
    candidate = struct((col("position") > 0).alias("edited"), "suggestion")
    return (
        _generate_deletion_variants(matchable_names)
        .join(best_per_key, ["position", "remainder"])
        .groupBy("name")
        .agg(F.min(candidate)["suggestion"].alias("suggestion"))
    )


def _generate_deletion_variants(names: DataFrame) -> DataFrame:
    """Emit each lowercased name with and without the character at each position. Position 0 means no edit."""
    text, position = col("text"), col("position")
    deletion_variant = overlay(text, lit(""), position, lit(1))
    variants = when(
        position.between(1, F.length(text)), array(text, deletion_variant)
    ).otherwise(array(text))
    return (
        names.select("name", lower("name").alias("text"))
        .withColumn("position", explode(sequence(lit(0), F.length(text) + 1)))
        .select("name", "position", explode(variants).alias("remainder"))
    )
