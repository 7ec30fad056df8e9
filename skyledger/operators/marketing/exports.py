"""Parse, validate and merge the CSV files that analysts export from the advertising platforms.

Each file has its own header, so columns are resolved by name per file and mapped to a common schema.
Multiline records are not supported, so an unclosed quote invalidates only its own line.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    arrays_overlap,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from skyledger.functions.clock import in_last_weeks, week_index
from skyledger.functions.metrics import sum_measures
from skyledger.functions.parsing import closes_quotes, csv_fields, parse_day
from skyledger.operators.shaping import with_column_no_pushdown
from skyledger.schemas import MEASURE_FIELDS, MEASURES, MONEY, MONEY_TOTAL

KEY_COLUMNS = ("date", "campaign")
EXPORT_COLUMNS = (*KEY_COLUMNS, "city", *MEASURES)
LINE_KEY = ("file_id", "line_no")
CAMPAIGN_DAY_KEY = ("brand", "channel", "campaign", "report_date")

_EXPORT_PATH_PATTERN = r"\Adata/([^/]+)/([^/]+)\.csv\z"
_COUNT_PATTERN = r"\A-?\d{1,12}\z"
_AMOUNT_PATTERN = r"\A-?\d{1,12}(\.\d{1,2})?\z"
_LINEAGE_COLUMNS = (*LINE_KEY, "brand", "channel", "uploaded_at", "line")
_LINES_PER_BLOCK = 1_000


def read_exports(files_df: DataFrame) -> DataFrame:
    """Parse the uploads at ``data/BRAND/CHANNEL.csv`` into one row of string columns per non-empty data line.

    A line is ``well_formed`` if its quotes are balanced and it has as many fields as its header; otherwise
    its parsed columns are null. ``line`` keeps the original text.
    """
    header = col("header")
    positions = array(
        *(nullif(array_position(header, name), lit(0)) - 1 for name in EXPORT_COLUMNS)
    )
    lines_df = (
        files_df.filter(col("file_path").rlike(_EXPORT_PATH_PATTERN))
        .withColumn("header", _parse_column_names(_extract_header_line()))
        .select(
            "file_id",
            "uploaded_at",
            "csv_text",
            regexp_extract("file_path", _EXPORT_PATH_PATTERN, 1).alias("brand"),
            regexp_extract("file_path", _EXPORT_PATH_PATTERN, 2).alias("channel"),
            array_size(header).alias("width"),
            positions.cast("array<int>").alias("positions"),
        )
        .select("*", posexplode(split("csv_text", r"\r?\n")).alias("index", "line"))
        .filter((col("index") > 0) & (col("line") != ""))
        .withColumn("line_no", col("index") + 1)
        # Repartition by blocks of lines to avoid skew: the largest brand's files are far longer than the rest.
        .repartition("file_id", floor(col("line_no") / _LINES_PER_BLOCK))
    )
    line = col("line")
    is_well_formed = col("well_formed")
    parsed_cols = [
        when(
            is_well_formed, nullif(trim(get("fields", col("positions")[i])), lit(""))
        ).alias(name)
        for i, name in enumerate(EXPORT_COLUMNS)
    ]
    return (
        with_column_no_pushdown(
            lines_df, "fields", when(closes_quotes(line), csv_fields(line))
        )
        .withColumn("well_formed", array_size("fields").eqNullSafe(col("width")))
        .select(*_LINEAGE_COLUMNS, "well_formed", *parsed_cols)
    )


def validate_exports(lines_df: DataFrame) -> DataFrame:
    """Tag each ``read_exports`` line with its first ``error``, and cast valid lines. Missing measures stay null."""
    measure_cols = {
        field.name: col(field.name).try_cast(field.dataType) for field in MEASURE_FIELDS
    }
    bad_number_flags = [
        ~col(field.name).rlike(
            _AMOUNT_PATTERN if field.dataType == MONEY else _COUNT_PATTERN
        )
        for field in MEASURE_FIELDS
    ]
    error = (
        when(~col("well_formed"), "malformed")
        .when(col("date").isNull() | col("campaign").isNull(), "missing_key")
        .when(parse_day(col("date")).isNull(), "bad_date")
        .when(greatest(*bad_number_flags), "bad_number")
        .when(least(*measure_cols.values()) < 0, "negative")
    )
    typed_cols = {
        "report_date": col("date").try_cast("date"),
        "campaign": col("campaign"),
        "city": col("city"),
        **measure_cols,
    }
    is_valid = col("error").isNull()
    return with_column_no_pushdown(lines_df, "error", error).select(
        *_LINEAGE_COLUMNS,
        "error",
        *(when(is_valid, value).alias(name) for name, value in typed_cols.items()),
    )


def get_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the typed lines that passed ``validate_exports``."""
    return validated_df.filter(col("error").isNull()).drop("error", "line")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, each with its file, line number, original text and error."""
    return validated_df.filter(col("error").isNotNull()).select(
        *_LINEAGE_COLUMNS, "error"
    )


def get_latest_lines(lines_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines to the latest upload per campaign and day, with the total count of ``versions``."""
    line = struct("uploaded_at", *LINE_KEY, "city", *MEASURES)
    latest_df = lines_df.groupBy(*CAMPAIGN_DAY_KEY).agg(
        F.max(line).alias("line"), count("*").alias("versions")
    )
    return latest_df.select(*CAMPAIGN_DAY_KEY, "line.*", "versions")


def load_uploaded_metrics(files_df: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate uploads into one row of metrics per campaign and day."""
    return get_latest_lines(get_valid_lines(validate_exports(read_exports(files_df))))


def audit_headers(files_df: DataFrame) -> DataFrame:
    """Check each upload against the expected format, returning a ``verdict`` and any unknown or missing columns."""
    header = col("header")
    expected_columns = lit(list(EXPORT_COLUMNS))
    file_error = when(~col("file_path").rlike(_EXPORT_PATH_PATTERN), "stray").when(
        coalesce(_extract_header_line(), lit("")) == "", "empty"
    )
    header_error = (
        when(arrays_overlap("absent_columns", lit(list(KEY_COLUMNS))), "no_key")
        .when(
            array_size(array_distinct(header)) < array_size(header), "repeated_column"
        )
        .when(array_size("unknown_columns") > 0, "unknown_column")
    )
    return (
        files_df.withColumn("unreadable", file_error)
        .withColumn(
            "header",
            when(
                col("unreadable").isNull(), _parse_column_names(_extract_header_line())
            ),
        )
        .withColumns(
            {
                "unknown_columns": sort_array(array_except(header, expected_columns)),
                "absent_columns": sort_array(array_except(expected_columns, header)),
            }
        )
        .select(
            "file_id",
            "file_path",
            coalesce("unreadable", header_error, lit("standard")).alias("verdict"),
            "unknown_columns",
            "absent_columns",
        )
    )


def reconcile_uploads_with_feed(
    uploads_df: DataFrame, feed_df: DataFrame, refresh_date: date, weeks: int = 2
) -> DataFrame:
    """Compare each measure's weekly totals between the uploads and the platform feed, and add a ``verdict``.

    Both inputs have one row per campaign and day. They are unioned and aggregated rather than joined.
    """
    columns = ("brand", "channel", "report_date", *MEASURES)
    combined_df = uploads_df.select(*columns, lit(True).alias("uploaded")).union(
        feed_df.select(*columns, lit(False))
    )
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            col("exports")[name].cast(MONEY_TOTAL).alias("export_total"),
            col("feed")[name].cast(MONEY_TOTAL).alias("feed_total"),
        )
        for name in MEASURES
    ]
    export_total = col("export_total")
    feed_total = col("feed_total")
    match_status = (
        when(feed_total.isNull(), "export_only")
        .when(export_total.isNull(), "feed_only")
        .when(export_total == feed_total, "match")
        .otherwise("differs")
    )
    return (
        combined_df.filter(in_last_weeks(col("report_date"), refresh_date, weeks))
        .groupBy(
            "brand", "channel", week_index("report_date", refresh_date).alias("week")
        )
        .agg(
            sum_measures("uploaded").alias("exports"),
            sum_measures("NOT uploaded").alias("feed"),
        )
        .select("brand", "channel", "week", inline(array(*measure_structs)))
        .filter(export_total.isNotNull() | feed_total.isNotNull())
        .withColumns(
            {
                "difference": (export_total - feed_total).cast(MONEY_TOTAL),
                "verdict": match_status,
            }
        )
    )


def combine_with_feed(uploads_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return daily totals per channel, preferring the platform feed and falling back to the uploads.

    Both inputs have one row per campaign and day. They have no campaign join key in common, so each channel's
    day comes entirely from one ``source``, and gaps are not filled from the other.
    """
    group_keys = ("brand", "channel", "report_date")
    from_feed = col("from_feed")
    combined_df = feed_df.select(
        *group_keys, *MEASURES, lit(True).alias("from_feed")
    ).union(uploads_df.select(*group_keys, *MEASURES, lit(False)))
    has_feed = bool_or(from_feed)

    def sum_preferred_source(value: Column) -> Column:
        return when(has_feed, F.sum(when(from_feed, value))).otherwise(F.sum(value))

    return combined_df.groupBy(*group_keys).agg(
        when(has_feed, "feed").otherwise("export").alias("source"),
        (has_feed & ~bool_and(from_feed)).alias("in_both"),
        sum_preferred_source(lit(1)).alias("campaigns"),
        *(sum_preferred_source(col(name)).alias(name) for name in MEASURES),
    )


def _extract_header_line() -> Column:
    return regexp_extract("csv_text", r"\A\x{FEFF}?([^\n]*?)(?:\r?\n|\z)", 1)


def _parse_column_names(header: Column) -> Column:
    return transform(csv_fields(header), lambda name: lower(trim(name)))
