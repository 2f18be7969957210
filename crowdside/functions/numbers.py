"""Expressions that parse numbers from report text and format them for display and JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdside.functions.binding import let

# Strings that represent a missing value in a put/call table.
MISSING_VALUE_MARKERS = ("", "NA", "N/A", "NaN", "null")

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_DOUBLE_SIGNIFICANT_DIGITS = 17

# Below this limit, Spark's format_number has enough precision to be exact to two decimal places.
_EXACT_FORMAT_LIMIT = 1e13

# The largest double has 309 digits, which fit in 18 groups of 18 digits.
_GROUP_DIGITS, _GROUPS = 18, 18


def lenient_integer(text: Column) -> Column:
    """Parse an integer after removing everything but digits and ``-``. Used for net positions.

    Returns 0 if the text is null or empty after cleaning. Returns null for malformed input: a lone
    or misplaced minus sign, digits other than ASCII or full-width, or a value that overflows bigint.
    """

    def parse(without_commas: Column) -> Column:
        numeric_chars = F.regexp_replace(without_commas, r"[^\p{Nd}-]++", "")
        cleaned_value = let(
            F.translate(numeric_chars, _FULL_WIDTH_DIGITS, "0123456789"),
            lambda digits: F.when(digits != "", digits.try_cast("bigint")).otherwise(0),
        )
        # Fast path: cleaning costs several times as much as checking that a value is already clean.
        return F.when(
            without_commas.rlike(r"\A-?[0-9]+\z"), without_commas.try_cast("bigint")
        ).otherwise(cleaned_value)

    return let(F.replace(text, F.lit(",")), parse)


def is_missing(text: Column) -> Column:
    """Return whether a cell holds a missing-value marker, as opposed to a malformed value."""
    return text.isin(*MISSING_VALUE_MARKERS)


def strict_count(text: Column) -> Column:
    """Parse an integer with optional sign and thousands separators (``12.0`` is 12), else null."""
    return _extract_number(text, r"\A[+-]?[0-9]++(?=(?:\.0++)?\z)").try_cast("bigint")


def strict_decimal(text: Column) -> Column:
    """Parse a plain decimal with optional sign and thousands separators, else null."""
    return _extract_number(text, r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z").try_cast("double")


def _extract_number(text: Column, pattern: str) -> Column:
    # Validate the format first because a cast alone would accept "1d", "1e3" and "Infinity".
    return F.get(
        F.regexp_extract_all(F.replace(text, F.lit(",")), F.lit(pattern), 0), 0
    )


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def signed_text(value: Column) -> Column:
    """Format an integer with a sign and thousands separators; zero is unsigned, null stays null."""
    return F.when(value == 0, "0").when(
        value.isNotNull(), F.format_string("%+,d", value)
    )


def two_decimals(value: Column) -> Column:
    """Format a finite double to two decimal places.

    Rounds half to even on the binary value, so 2.675 gives ``2.67``.
    """

    def format_finite(number: Column) -> Column:
        magnitude = F.abs(number)
        sign = F.when(number < 0, "-").otherwise("")
        fraction = F.bround(magnitude % 1 * 100).cast("decimal(3, 0)") / 100
        exact = (F.floor(magnitude) + fraction).cast("decimal(21, 2)").cast("string")
        formatted = F.call_function("format_number", number, F.lit("0.00"))
        return (
            F.when(magnitude < _EXACT_FORMAT_LIMIT, formatted)
            .when(magnitude < 2.0**62, F.concat(sign, exact))
            .when(
                magnitude.isNotNull(),
                F.concat(sign, _format_large_double(magnitude), F.lit(".00")),
            )
        )

    return let(finite_or_null(value), format_finite)


def _format_large_double(magnitude: Column) -> Column:
    """Format a double too large for bigint arithmetic as an exact integer string.

    Repeatedly doubles its leading bits, using an array of digit groups for arbitrary precision.
    """
    base = 10**_GROUP_DIGITS

    def multiply_by_two(groups: Column, _: Column) -> Column:
        def double_with_carry(group: Column, index: Column) -> Column:
            return group * 2 % base + F.when(
                F.get(groups, index + 1) >= base // 2, 1
            ).otherwise(0)

        return F.transform(groups, double_with_carry)

    exponent = F.floor(F.log2(magnitude)) - 57
    leading_bits = (magnitude / F.pow(F.lit(2.0), exponent)).cast("bigint")
    initial_groups = F.array_append(
        F.array_repeat(F.lit(0).cast("bigint"), _GROUPS - 1), leading_bits
    )
    groups = F.aggregate(
        F.sequence(F.lit(1), exponent), initial_groups, multiply_by_two
    )
    padded = F.transform(
        groups, lambda group: F.lpad(group.cast("string"), _GROUP_DIGITS, "0")
    )
    return F.ltrim(F.array_join(padded, ""), F.lit("0"))


def shortest_decimal(value: Column) -> Column:
    """Format a finite double as the shortest plain decimal that round-trips, such as ``90.0``.

    A string cast does this from 0.001 up to ten million, but uses scientific notation outside
    that range.
    """
    return let(
        finite_or_null(value).cast("string"),
        lambda text: F.when(
            text.contains("E"), _format_without_exponent(value)
        ).otherwise(text),
    )


def _format_without_exponent(value: Column) -> Column:
    magnitude = F.abs(value)
    mantissa, exponent = (
        F.substring_index(magnitude.cast("string"), "E", side) for side in (1, -1)
    )
    digits = F.replace(mantissa, F.lit("."))

    def build_candidates(precision: Column) -> Column:
        """Return the value rounded down and up to ``precision`` digits, nearest first."""
        truncated = F.left(digits, precision).cast("bigint")
        round_up = (F.substr(digits, precision + 1) > "5").cast("int")
        power_of_ten = (exponent.cast("int") + 1 - precision).alias("zeros")
        significands = F.array(truncated + round_up, truncated + 1 - round_up)
        return F.transform(
            significands,
            lambda x: F.struct(x.cast("string").alias("digits"), power_of_ten),
        )

    def round_trips(candidate: Column) -> Column:
        return (
            F.concat(candidate["digits"], F.lit("E"), candidate["zeros"]).cast("double")
            == magnitude
        )

    def format_plain(candidate: Column) -> Column:
        significand = candidate["digits"]
        power_of_ten = candidate["zeros"]
        padded = F.lpad(
            significand, F.greatest(F.length(significand), 1 - power_of_ten), "0"
        )
        fractional_text = F.overlay(
            padded, F.lit("."), F.length(padded) + power_of_ten + 1, 0
        )
        integer_text = F.concat(
            significand, F.repeat(F.lit("0"), power_of_ten), F.lit(".0")
        )
        return F.when(power_of_ten >= 0, integer_text).otherwise(
            F.regexp_replace(fractional_text, "0+$", "")
        )

    # Before Java 19, casting a double to a string may produce more digits than necessary.
    candidates = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.lit(_DOUBLE_SIGNIFICANT_DIGITS)), build_candidates
        )
    )
    shortest = F.get(F.filter(candidates, round_trips), 0)
    return F.concat(F.when(value < 0, "-").otherwise(""), let(shortest, format_plain))
