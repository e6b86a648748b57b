"""General column helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(*columns: Column) -> Column:
    """Block predicate pushdown so downstream filters do not recompute expensive ``columns``.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse each line several times. Filters on a generator's output are not pushed down.
    """
    return F.inline(F.array(F.struct(*columns)))


def integer_at(values: Iterable[int | None], index: Column) -> Column:
    """Return ``values[index]`` as a bigint column, using a single array literal."""
    literals = ",".join("NULL" if value is None else f"{value}L" for value in values)
    return F.get(F.expr(f"CAST(array({literals}) AS array<bigint>)"), index)


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Explode each input row into the given ``rows``, which must all have the same columns."""
    structs = [
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return F.inline(F.array(*structs))
