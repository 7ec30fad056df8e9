"""Randomness tests for short strings, implemented as column expressions.

Standard randomness tests have little power on short strings, so the hypotheses are reversed, as in an equivalence
test: the null hypothesis is that the string is non-random, meaning it deviates from randomness by at least a
fixed effect size per symbol. A small p-value is evidence of randomness, and only a long string can produce a very
small one. All three tests must reject the null hypothesis, so the combined p-value is the maximum of the three.
"""

import math
import string
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    asin,
    coalesce,
    exp,
    get,
    greatest,
    ifnull,
    lit,
    position,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from skyledger.functions.parsing import evaluate_once


class Encoding(NamedTuple):
    """An alphabet and the minimum index of coincidence of a non-random string in that alphabet."""

    name: str
    alphabet: str
    coincidence: float


# Ordered from the narrowest alphabet to the widest. The index of coincidence of prose is about 0.065.
ENCODINGS = (
    Encoding("decimal", string.digits, 0.18),
    Encoding("hex", string.digits + "abcdef", 0.125),
    Encoding("upper_hex", string.digits + "ABCDEF", 0.125),
    Encoding("letters", string.ascii_lowercase, 0.055),
    Encoding("upper_letters", string.ascii_uppercase, 0.055),
    Encoding("base32", string.ascii_uppercase + "234567", 0.07),
    Encoding("base36", string.digits + string.ascii_lowercase, 0.065),
    Encoding("upper_base36", string.digits + string.ascii_uppercase, 0.065),
    Encoding("mixed_letters", string.ascii_uppercase + string.ascii_lowercase, 0.05),
    Encoding(
        "base62", string.digits + string.ascii_uppercase + string.ascii_lowercase, 0.055
    ),
    Encoding(
        "base64",
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
        0.055,
    ),
    Encoding(
        "base64url",
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
        0.055,
    ),
    Encoding(
        "mixed_base64",
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/-_",
        0.055,
    ),
)

# Lag-1 correlation (by symbol rank or alphabet half) assumed for counters, alphabets and alternating patterns.
_BASELINE_CORRELATION = 0.75


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of the token's inferred ``encoding`` and ``p_value``, or null if no known alphabet matches."""

    def run_tests(encoding: Column) -> Column:
        alphabet_size = F.length(encoding["alphabet"])

        def build_result(symbols: Column) -> Column:
            z_score = greatest(
                _uniformity_score(symbols, alphabet_size, encoding["coincidence"]),
                _runs_score(symbols, alphabet_size),
                _serial_correlation_score(symbols, alphabet_size),
            )
            return struct(
                encoding["name"].alias("encoding"), normal_cdf(z_score).alias("p_value")
            )

        symbols = transform(
            split(token, ""), lambda symbol: position(symbol, encoding["alphabet"]) - 1
        )
        return when(encoding.isNotNull(), evaluate_once(symbols, build_result))

    return evaluate_once(_infer_encoding(token), run_tests)


def wordlike_fraction(token: Column) -> Column:
    """Return the fraction of the token that looks like words or numbers when split at character class boundaries."""

    def is_word(segment: Column) -> Column:
        is_pronounceable = segment.rlike("(?i)[aeiouy]") & ~segment.rlike(
            "(?i)[^aeiouy]{5}"
        )
        return (F.length(segment) >= 3) & (
            is_pronounceable | segment.rlike("^[0-9]{4}")
        )

    segments = regexp_extract_all(token, lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+"), 0)
    return F.length(array_join(F.filter(segments, is_word), "")) / F.length(token)


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 1e-5 (Abramowitz and Stegun, formula 26.2.16)."""

    def cdf(x: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(x))
        tail = (
            0.3989422804
            * exp(-x * x / 2)
            * t
            * (0.4361836 + t * (-0.1201676 + t * 0.9372980))
        )
        return when(x < 0, tail).otherwise(1 - tail)

    return evaluate_once(z, cdf)


def _infer_encoding(token: Column) -> Column:
    def match_encoding(encoding: Encoding) -> Column:
        fields = (lit(value).alias(name) for name, value in encoding._asdict().items())
        return when(token.rlike(rf"^[\Q{encoding.alphabet}\E]+$"), struct(*fields))

    return coalesce(*map(match_encoding, ENCODINGS))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def _uniformity_score(
    symbols: Column, alphabet_size: Column, coincidence: Column
) -> Column:
    """Compare the chi-squared statistic with a non-random baseline. Its square root has roughly unit variance."""
    length = size(symbols)
    counts = transform(
        array_distinct(symbols),
        lambda symbol: size(F.filter(symbols, lambda x: x == symbol)),
    )
    chi_squared = (
        alphabet_size
        * _array_sum(transform(counts, lambda count: F.pow(count, 2)))
        / length
        - length
    )
    baseline = alphabet_size - 1 + (length - 1) * (alphabet_size * coincidence - 1)
    return sqrt(greatest(chi_squared, lit(0.0))) - sqrt(baseline)


def _runs_score(symbols: Column, alphabet_size: Column) -> Column:
    """Score runs above and below the alphabet midpoint. In a random string, each symbol ends a run half the time."""
    num_pairs = size(symbols) - 1
    run_ends = F.filter(
        symbols,
        lambda symbol, i: (symbol * 2 < alphabet_size)
        != (get(symbols, i + 1) * 2 < alphabet_size),
    )
    return _correlation_score(1 - 2 * size(run_ends) / num_pairs, num_pairs)


def _serial_correlation_score(symbols: Column, alphabet_size: Column) -> Column:
    """Score the lag-1 autocorrelation of the symbol ranks, centred on the alphabet mean."""
    mean = (alphabet_size - 1) / 2
    products = transform(
        symbols,
        lambda symbol, i: (symbol - mean) * (ifnull(get(symbols, i + 1), mean) - mean),
    )
    squares = transform(symbols, lambda symbol: F.pow(symbol - mean, 2))
    return _correlation_score(
        _array_sum(products) / _array_sum(squares), size(symbols) - 1
    )


def _correlation_score(correlation: Column, num_pairs: Column) -> Column:
    """Return a z-score against the baseline. The arcsine stabilises the variance from (1 - r^2) / n to 1 / n."""
    return (asin(F.abs(correlation)) - math.asin(_BASELINE_CORRELATION)) * sqrt(
        num_pairs
    )
