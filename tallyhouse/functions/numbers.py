"""Strict numeric parsing and exact decimal arithmetic.

A valid number has an optional sign, ASCII digits with an optional decimal point, an optional exponent, and optional
surrounding whitespace. Spark's casts are more lenient (``12d``, ``NaN``), so input is validated by regex first.
A value's digits never pass through binary floating point.
"""

from tallyhouse.functions.sql import literal

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = literal(rf"(?U)^\s*+{_MANTISSA}(?:[eE][+-]?[0-9]++)?\s*+\z")
# Fast path: nearly all values match this pattern and can be cast directly.
_PLAIN_NUMBER_PATTERN = literal(r"^\s*+[+-]?[0-9]{1,18}+(?:\.[0-9]*+)?\s*+\z")
_SIGN_PATTERN = literal(r"(?U)^\s*+(-?)")
_NON_SIGNIFICANT_PATTERN = literal(r"(?Us)^[^1-9eE]++|\.|[eE\s].*+")
_INTEGER_DIGITS_PATTERN = literal(r"^[^0-9.]*+0*+([0-9]*+)")
_FRACTION_LEADING_ZEROS_PATTERN = literal(r"^[^1-9.]*+\.(0*+)")
# Ignore the exponent when the mantissa is zero, since the cast would reject a large exponent.
_EXPONENT_PATTERN = literal(r"^[^1-9eE]*+[1-9][^eE]*+[eE]([+-]?[0-9]++)")
# In any decimal type, more integer digits than this overflow, and more leading fractional zeros round to 0.
_MAX_DIGITS = 40
# Further digits fall outside a bigint's integer part, but could cause it to round up.
_BIGINT_DIGITS = 19


def is_number(text: str) -> str:
    """Check whether ``text`` is a valid number of any magnitude."""
    return f"({text} RLIKE {_NUMBER_PATTERN})"


def parse_decimal(text: str, decimal_type: str) -> str:
    """Parse ``text`` as ``decimal_type``, rounding half up. Return null on invalid input or overflow."""
    return f"try_cast(IF({text} RLIKE {_PLAIN_NUMBER_PATTERN}, {text}, {_to_scientific_notation(text, _MAX_DIGITS)}) AS {decimal_type})"


def parse_bigint(text: str) -> str:
    """Parse ``text`` as a bigint, truncating toward zero. Return null on invalid input or overflow."""
    fallback = f"try_cast(try_cast({_to_scientific_notation(text, _BIGINT_DIGITS)} AS DECIMAL(38,19)) AS BIGINT)"
    return f"IF({text} RLIKE {_PLAIN_NUMBER_PATTERN}, CAST(substring_index({text}, '.', 1) AS BIGINT), {fallback})"


def _to_scientific_notation(text: str, n_digits: int) -> str:
    """Normalize a number of any length to ``.<digits>e<magnitude>`` for a fast decimal cast; null if invalid.

    This path is rarely taken, so it is wrapped in a lambda, which Spark interprets. Generating code for every column
    of a wide table would exceed the JVM's method size limit.
    """
    sign = f"regexp_extract(cell, {_SIGN_PATTERN})"
    digits = f"substr({_significant_digits('cell')}, 1, {n_digits})"
    magnitude = f"string(int(least(greatest({_magnitude('cell')}, -{_MAX_DIGITS}D), {_MAX_DIGITS}D)))"
    normalized = f"IF({is_number('cell')}, concat({sign}, '.', {digits}, '0e', {magnitude}), NULL)"
    return f"transform(array({text}), cell -> {normalized})[0]"


def _significant_digits(number: str) -> str:
    return f"regexp_replace({number}, {_NON_SIGNIFICANT_PATTERN}, '')"


def _magnitude(number: str) -> str:
    """Return the base-10 exponent for the mantissa ``.<significant digits>``, as a double so that any exponent fits."""
    n_integer_digits, n_leading_zeros = (
        f"length(regexp_extract({number}, {pattern}))"
        for pattern in (_INTEGER_DIGITS_PATTERN, _FRACTION_LEADING_ZEROS_PATTERN)
    )
    return f"({n_integer_digits} - {n_leading_zeros} + coalesce(try_cast(regexp_extract({number}, {_EXPONENT_PATTERN}) AS DOUBLE), 0))"


def truncated_sum(strings: str) -> str:
    """Return the exact sum of an array of numeric strings, truncated toward zero, as a ``decimal(38,0)``.

    Non-numeric strings are ignored. The result is null if the array is null or any value overflows a bigint.
    To avoid intermediate rounding, fractions are added digit by digit with carry, least significant digit first.
    """
    numbers = f"filter({strings}, text -> {is_number('text')})"
    integer_sum = _exact_sum(
        f"transform({numbers}, number -> {parse_bigint('number')})"
    )
    sorted_digits = f"array_append(sort_array({_fractional_digits(numbers)}, false), struct(0D AS place, 0L AS digit))"
    divisor = "bigint(pow(10, IF(sum.place = entry.place, 0, least(sum.place - entry.place, 18))))"
    next_state = f"""struct(
        entry.place AS place,
        (sum.carry - pmod(sum.carry, {divisor})) DIV {divisor} + entry.digit AS carry,
        sum.has_rest OR pmod(sum.carry, {divisor}) != 0 AS has_rest)"""
    truncated = f"transform(array({integer_sum} + sum.carry), floor -> floor + int(floor < 0 AND sum.has_rest))[0]"
    initial_state = "struct(double('inf') AS place, 0L AS carry, false AS has_rest)"
    return f"aggregate({sorted_digits}, {initial_state}, (sum, entry) -> {next_state}, sum -> {truncated})"


def _fractional_digits(numbers: str) -> str:
    """Return every nonzero fractional digit in ``numbers`` as a struct of 1-based ``place`` and signed ``digit``."""
    sign = f"bigint(regexp_extract(number, {_SIGN_PATTERN}) || '1')"
    digits_per_number = f"""transform(
        array(struct({_magnitude("number")} AS magnitude, {sign} AS sign)),
        scale -> transform(
            split({_significant_digits("number")} || '0', ''),
            (digit, at) -> struct(at + 1 - scale.magnitude AS place, scale.sign * int(digit) AS digit)))[0]"""
    digits = f"flatten(transform(filter({numbers}, number -> number RLIKE '[.eE]'), number -> {digits_per_number}))"
    return f"filter({digits}, entry -> entry.place > 0 AND entry.digit != 0)"


def widened(count: str) -> str:
    """Cast a bigint to decimal so that summing up to a billion maximum values cannot overflow."""
    return f"CAST({count} AS DECIMAL(19,0))"


def ratio(dividend: str, divisor: str) -> str:
    """Return the unrounded quotient as a double, or null if the divisor is zero."""
    return f"try_divide(CAST({dividend} AS DOUBLE), {divisor})"


def rounded_ratio(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Return the exact quotient rounded half up to ``decimal(precision, scale)``, or null if the divisor is zero.

    Decimal division rounds its own result, so double rounding could round up a value just below the midpoint.
    Truncating to one extra decimal place avoids this.
    """
    scale_factor = 10 ** (scale + 1)
    truncated = f"(({dividend}) * {scale_factor}BD) DIV nullif({divisor}, 0)"
    return f"try_cast(({truncated}) / {scale_factor}BD AS DECIMAL({precision},{scale}))"


def cast_money(amount: str) -> str:
    """Cast ``amount`` to the decimal type used for all monetary totals."""
    return f"CAST({amount} AS DECIMAL(18,2))"


def map_total(counts: str) -> str:
    """Return the exact sum of a map's values as a ``decimal(38,0)``. Null values and null maps count as 0."""
    return f"coalesce({_exact_sum(f'array_compact(map_values({counts}))')}, 0)"


def beyond_bigint(total: str) -> str:
    """Check whether the decimal ``total`` overflows a bigint. Return false for null."""
    return f"(({total} NOT BETWEEN {-(2**63)} AND {2**63 - 1}) IS TRUE)"


def _exact_sum(counts: str) -> str:
    return f"aggregate({counts}, CAST(0 AS DECIMAL(38,0)), (total, count) -> total + count)"
