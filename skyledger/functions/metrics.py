"""Canonical definitions of channel metrics, their percent change and the resulting status."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct, try_divide, when

from skyledger.schemas import MEASURES

# Ratio metric -> (numerator, denominator, scale). Any other metric is the plain sum of the measure it names.
RATIO_METRICS = {
    "ctr": ("clicks", "impressions", 100),
    "open_rate": ("opens", "sends", 100),
    "cpc": ("spend", "clicks", 1),
}

# Week-over-week change thresholds, in percent: on track above the first, underperforming below the second.
ON_TRACK_PCT = 10.0
UNDERPERFORMING_PCT = -10.0

NO_DATA = "No data this week"


def has_any_measure() -> Column:
    """Check whether a row has any non-null measure. Zero counts as a value; a retracted day has only nulls."""
    return coalesce(*MEASURES).isNotNull()


def sum_measures(condition: str = "true") -> Column:
    """Aggregate the rows matching the SQL ``condition`` into a struct with the sum of each measure."""
    return struct(
        *(
            F.expr(f"sum({name}) FILTER (WHERE {condition}) AS {name}")
            for name in MEASURES
        )
    )


def merge_measure_totals(totals_col: str) -> Column:
    """Aggregate a column of ``sum_measures`` structs by summing each field."""
    return struct(*(F.expr(f"sum({totals_col}.{name}) AS {name}") for name in MEASURES))


def metric_numerator(totals_col: str) -> Column:
    """Return the scaled numerator of a row's ``metric`` from a ``sum_measures`` struct; null for an unknown metric."""
    exprs = {
        name: f"double({totals_col}.{measure}) * {scale}"
        for name, (measure, _, scale) in RATIO_METRICS.items()
    }
    return _case_by_metric(
        exprs | {measure: f"double({totals_col}.{measure})" for measure in MEASURES},
        otherwise="NULL",
    )


def metric_denominator(totals_col: str) -> Column:
    """Return the denominator of a row's ``metric``, or 1 for a plain sum."""
    exprs = {
        name: f"double({totals_col}.{measure})"
        for name, (_, measure, _) in RATIO_METRICS.items()
    }
    return _case_by_metric(exprs, otherwise="1")


def metric_value(totals_col: str) -> Column:
    """Compute a row's ``metric`` as a ratio of sums rather than a mean of daily ratios."""
    return try_divide(metric_numerator(totals_col), metric_denominator(totals_col))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return safe_divide(part * 100.0, total)


def percent_change(value: Column, prior: Column) -> Column:
    """Return the percent change from ``prior``, or null if either input is null or ``prior`` is zero."""
    return percent(value - prior, prior)


def round_for_comparison(value: Column) -> Column:
    """Round to six decimals for comparisons, so that 1.0 to 1.1 is a change of 10%, not 10.000000000000009%."""
    return F.round(value, 6)


def classify_status(
    change_pct: Column,
    upper: Column | float = ON_TRACK_PCT,
    lower: Column | float = UNDERPERFORMING_PCT,
) -> Column:
    """Classify a change as 'On track', 'Watch' or 'Underperforming'. A change exactly on a threshold is 'Watch'."""
    rounded_change = round_for_comparison(change_pct)
    return (
        when(rounded_change > upper, "On track")
        .when(rounded_change < lower, "Underperforming")
        .when(change_pct.isNotNull(), "Watch")
    )


def to_improvement_pct(change_pct: Column, lower_is_better: Column) -> Column:
    """Negate the change for cost metrics, so that a positive value always means an improvement."""
    return when(lower_is_better, 0 - change_pct).otherwise(change_pct)


def _case_by_metric(exprs: dict[str, str], otherwise: str) -> Column:
    cases = " ".join(f"WHEN '{metric}' THEN {expr}" for metric, expr in exprs.items())
    return F.expr(f"CASE metric {cases} ELSE {otherwise} END")
