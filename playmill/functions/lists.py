"""Conversions of short ranked lists between one array per key and one row per entry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_ranked_list(rank_col: str, entry: Column) -> Column:
    """Collect a small group's non-null ``entry`` values into an array ordered by ``rank_col``."""
    ranked = F.when(entry.isNotNull(), F.struct(rank_col, entry.alias("entry")))
    return F.sort_array(F.collect_list(ranked))["entry"]


def unnest(df: DataFrame, array_col: str, rank_col: str) -> DataFrame:
    """Explode ``array_col`` into rows of the other columns, a 1-based rank and the struct fields."""
    other_cols = df.drop(array_col).columns
    exploded = df.select(*other_cols, F.posexplode(array_col).alias("place", "entry"))
    return exploded.select(*other_cols, (F.col("place") + 1).alias(rank_col), "entry.*")
