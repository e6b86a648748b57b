"""Column expressions for the train/test split, error metrics and vector arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmill.schemas import COUNT

TEST_TENTHS = 2


def is_held_out(test_tenths: int = TEST_TENTHS) -> Column:
    """Return whether a play belongs to the test set.

    The split depends only on the MD5 of ``tid``, so it is deterministic across runs and clusters
    and stays stable when other plays are added.
    """
    hash_prefix = F.substring(F.md5(F.col("tid").cast("string")), 1, 4)
    return F.conv(hash_prefix, 16, 10).cast("int") % 10 >= 10 - test_tenths


def is_missing(value: Column) -> Column:
    """Return whether ``value`` is null or NaN."""
    return value.isNull() | F.isnan(value)


def squared_error(prediction: Column) -> Column:
    """Return the squared error against the listen count, or null if either value is null."""
    return F.pow(prediction - F.col(COUNT), 2)


def rmse(prediction: Column) -> Column:
    """Return the root mean squared error over rows that have both a prediction and a count."""
    return F.sqrt(F.avg(squared_error(prediction)))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def dot(left: str, right: str, length: int) -> Column:
    """Return the double-precision dot product of two array columns, or null if either is null.

    The sum is unrolled because higher-order array functions are interpreted rather than compiled.
    """
    terms = [f"double({left}[{i}]) * double({right}[{i}])" for i in range(length)]
    return F.expr(" + ".join(terms) or "double(NULL)")
