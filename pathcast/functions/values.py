"""Column expressions for reading spreadsheet cells and doing model arithmetic.

Everything here returns a ``Column`` built from Spark's built-in functions, so
the expressions stay inside whole-stage code generation and work unchanged in
``select``, ``filter``, aggregates and higher-order lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal literal: optional sign, digits with an optional point (or a
# leading point), optional exponent. Matches what a spreadsheet user types as a
# number, e.g. "2025", "2031.7", "-3", ".5", "2e3".
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INT_MIN = -2147483648.0
_INT_MAX = 2147483647.0


def number_text(number: Column) -> Column:
    """Shortest decimal text of a double: ``2025``, ``2031.7``, ``0.00025``.

    No number from 1e-20 to 1e28 is printed in scientific form.
    """
    text = number.cast("string")
    size = F.abs(number)
    plain = F.when(size < 1, text.try_cast("decimal(38,37)").cast("string")).when(
        size >= 1e7, text.try_cast("decimal(38,10)").cast("string"))
    scientific = text.contains("E") & (size >= 1e-20)
    written = F.when(scientific, F.coalesce(plain, text)).otherwise(text)
    return F.regexp_replace(written, r"\.0+$|(\.[0-9]*[1-9])0+$", "$1")


def cell_value_text(text: Column, number: Column) -> Column:
    """What a cell reads as text: its text as typed, else its number in shortest form."""
    return F.coalesce(text, number_text(number))


def trim_space(text: Column) -> Column:
    """Strip white space, Unicode spaces included, from both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_decimal(text: Column) -> Column:
    """Trimmed text read as a finite decimal number, else null."""
    trimmed = trim_space(text)
    value = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def truncate_to_int(value: Column) -> Column:
    """Truncate a double toward zero; null unless finite and within 32-bit range."""
    fits = (value > F.lit(_INT_MIN - 1.0)) & (value < F.lit(_INT_MAX + 1.0)) & ~F.isnan(value)
    return F.when(fits, value.cast("int"))


def cell_int(text: Column, number: Column) -> Column:
    """A cell read as an integer: a number truncated, or text parsed as a decimal then truncated."""
    return truncate_to_int(F.coalesce(number, parse_decimal(text)))


def normalize_name(name: Column) -> Column:
    """Replace every run of white space (Unicode spaces included) with one underscore."""
    return F.regexp_replace(name, r"(?U)\s+", "_")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division with spreadsheet semantics under ANSI mode.

    ``x / 0`` is +/-infinity by the sign of ``x``, ``0 / 0`` is NaN, and a null on
    either side gives null. Spark's ANSI division would raise instead, and
    ``try_divide`` would hide the infinite result as a null.
    """
    return (
        F.when(numerator.isNull() | denominator.isNull(), F.lit(None).cast("double"))
        .when(denominator == 0, numerator * F.lit(float("inf")))
        .otherwise(numerator / denominator)
    )


def ratio_or_null(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or either side is null."""
    return F.when(denominator != 0, numerator / denominator)


def clean_sum(value: Column) -> Column:
    """Sum skipping nulls and NaN; 0.0 when nothing remains. Infinities propagate."""
    return F.coalesce(F.sum(F.when(~F.isnan(value), value)), F.lit(0.0))


def null_sum(value: Column) -> Column:
    """Sum skipping nulls; 0.0 for a group of nulls."""
    return F.coalesce(F.sum(value), F.lit(0.0))
