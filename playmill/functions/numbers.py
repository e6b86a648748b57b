"""Strict numeric parsing and formatting.

Spark's built-in casts accept more than the exchange formats allow (``NaN``, ``3d``, ``1.5`` as an
integer, tabs around a value), so text is validated with a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Numeric syntax for CSV lines and messages. Possessive quantifiers keep matching linear.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+ *+\z"
)
# Any invalid value that Spark's casts accept contains a character outside this set.
PLAIN_CHARACTERS_PATTERN = r"\A[-+0-9.eE,()]*+\z"

# At or above this magnitude, a double cannot distinguish consecutive integers.
EXACT_INTEGER_LIMIT = float(2**53)
# Any decimal with up to this many significant digits round-trips through a double.
SAFE_DIGITS = 15


def is_plain(text: Column) -> Column:
    """Return whether casting alone is strict enough to validate every field in ``text``.

    Checking the whole record once is cheaper than running a regex on each field.
    """
    return text.rlike(PLAIN_CHARACTERS_PATTERN)


def parse_integer(
    text: Column, data_type: DataType | str = "bigint", plain: Column | bool = False
) -> Column:
    """Parse ``text`` as an integer, returning null if it is invalid or overflows ``data_type``."""
    return F.when(F.lit(plain) | text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_number(text: Column, plain: Column | bool = False) -> Column:
    """Parse ``text`` as a double, returning null if it is invalid and infinity on overflow."""
    return F.when(F.lit(plain) | text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite; false for null, NaN and infinities."""
    return F.coalesce(F.abs(value.cast("double")) < float("inf"), F.lit(False))


def is_exact_integer(value: Column) -> Column:
    """Return whether a double is an integer in the exactly representable range; false for null."""
    return F.coalesce(
        (F.abs(value) < EXACT_INTEGER_LIMIT) & (F.rint(value) == value), F.lit(False)
    )


def format_shortest_double(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip, possibly in scientific notation."""
    text = value.cast("string")
    candidates = [
        F.format_string(f"%.{digits - 1}e", value) for digits in range(SAFE_DIGITS, 18)
    ]
    return F.coalesce(
        F.when(~text.contains("E") & (F.length(text) <= SAFE_DIGITS + 1), text),
        *(
            F.when(value == candidate.try_cast("double"), candidate)
            for candidate in candidates
        ),
    )


def expand_scientific_notation(text: Column) -> Column:
    """Expand ``1.250e+07`` to ``12500000.0``, leaving text without an exponent unchanged."""
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(text, r"[-.]|0*e.*", "")
    point_pos = F.substring_index(text, "e", -1).cast("int") + 1
    integer = F.when(point_pos > 0, F.rpad(digits, point_pos, "0")).otherwise("0")
    fraction = (
        F.when(point_pos <= 0, F.concat(F.repeat(F.lit("0"), -point_pos), digits))
        .when(point_pos < F.length(digits), F.substr(digits, point_pos + 1))
        .otherwise("0")
    )
    return F.when(
        text.contains("e"), F.concat(sign, integer, F.lit("."), fraction)
    ).otherwise(text)
