"""Safe arithmetic that returns null for undefined results, whether or not ANSI mode is on."""

import math
from decimal import Decimal

from pyspark.sql.types import DataType, DecimalType, LongType

GUARD_DECIMALS = 9
ZERO_TOLERANCE = 1e-12
# Number of significant decimal digits that a double is guaranteed to preserve.
_EXACT_DIGITS = 15


def is_finite(value: str) -> str:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return f"(abs({value}) < double('Infinity'))"


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite."""
    return f"CASE WHEN {is_finite(value)} THEN {value} END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null on a null operand, division by zero or overflow."""
    return finite_or_null(f"try_divide(double({numerator}), double({denominator}))")


def relative_change(new: str, old: str) -> str:
    """Compute the simple return from ``old`` to ``new``, as a fraction."""
    return f"({safe_divide(new, old)} - 1)"


def positive_part(value: str) -> str:
    """Return ``value`` if it is positive, otherwise zero (including for null)."""
    return f"CASE WHEN {value} > 0 THEN {value} ELSE 0D END"


def snap_to_zero(value: str) -> str:
    """Replace near-zero values with zero to remove floating-point cancellation error."""
    return f"CASE WHEN abs({value}) < {ZERO_TOLERANCE} THEN 0D ELSE {value} END"


def correlation(covariance: str, variance_a: str, variance_b: str) -> str:
    """Compute the Pearson correlation, clamped to [-1, 1]; null if either variance is zero."""
    corr = safe_divide(covariance, f"sqrt(({variance_a}) * ({variance_b}))")
    return f"CASE WHEN abs({corr}) > 1 THEN signum({corr}) ELSE {corr} END"


def fits_in_type(value: str, data_type: DataType) -> str:
    """Check whether a double fits the given decimal type, or else a bigint; null for null."""
    if isinstance(data_type, DecimalType):
        return f"(abs({value}) < {_overflow_threshold(data_type)!r}D)"
    return f"({value} >= -{2**63}D AND {value} < {2**63}D)"


def truncate_to_bigint(value: str) -> str:
    """Truncate a double toward zero to a bigint; null if it is not finite or overflows 64 bits."""
    return f"CASE WHEN {fits_in_type(value, LongType())} THEN bigint({value}) END"


def round_to_decimal(value: str, data_type: DecimalType) -> str:
    """Round a double to a decimal, half away from zero; null if it is not finite or overflows.

    Rounding to nine decimal places first ensures that a mean falling on half a cent rounds the
    same way regardless of summation order.
    """
    if data_type.scale >= 6 or data_type.precision - data_type.scale > 9:
        raise ValueError(
            f"{data_type.simpleString()} has over five decimals or nine whole digits"
        )
    nanos = f"bigint({value} * 1e{GUARD_DECIMALS} + signum({value}) * 0.5D)"
    # Spark casts a double to a decimal via its string form. An interval is an integer count of
    # microseconds, which Spark rounds with integer arithmetic, over ten times as fast.
    interval = f"INTERVAL '0.000001' SECOND * ({nanos} DIV 1000)"
    type_name = data_type.simpleString()
    max_int_digits = _EXACT_DIGITS - GUARD_DECIMALS
    if data_type.precision - data_type.scale <= max_int_digits:
        return f"CASE WHEN {fits_in_type(value, data_type)} THEN cast({interval} AS {type_name}) END"
    # Larger values are not exact to nine decimal places, so they fall back to the string cast.
    pre_rounded = f"cast({value} AS decimal(18, {GUARD_DECIMALS}))"
    return (
        f"CASE WHEN abs({value}) < 1e{max_int_digits} THEN cast({interval} AS {type_name})"
        f" WHEN {fits_in_type(value, data_type)} THEN cast({pre_rounded} AS {type_name}) END"
    )


def cast_to_storage_type(value: str, data_type: DataType) -> str:
    """Cast a double to its storage type, rounding to a decimal or truncating to a bigint."""
    return (
        round_to_decimal(value, data_type)
        if isinstance(data_type, DecimalType)
        else truncate_to_bigint(value)
    )


def _overflow_threshold(data_type: DecimalType) -> float:
    """Return the smallest double that overflows ``data_type`` after both rounding steps."""
    rounding_margin = sum(
        Decimal(5).scaleb(-scale - 1) for scale in (data_type.scale, GUARD_DECIMALS)
    )
    threshold = 10 ** (data_type.precision - data_type.scale) - rounding_margin
    nearest = float(threshold)
    return (
        nearest
        if Decimal(repr(nearest)) >= threshold
        else math.nextafter(nearest, math.inf)
    )
