"""Parse incoming CSV lines into typed records, rejected rows and audit counts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from playmill.functions.columns import pushdown_barrier
from playmill.functions.numbers import is_finite, parse_integer, parse_number
from playmill.functions.text import split_csv_line, unquote_csv_field
from playmill.operators.ordering import first_per_key
from playmill.runtime import checkpoint_to_parquet
from playmill.schemas import DELIVERED_PLAYS, DELIVERED_SONGS


@dataclass(frozen=True)
class CsvLayout:
    """The header and schema of a CSV source. The first field is a required row id."""

    name: str
    header: str
    schema: StructType


# The header lines of the two exports.
PLAYS_CSV_LAYOUT = CsvLayout(
    "plays", "tid,user_id,song_id,listen_count", DELIVERED_PLAYS
)
SONGS_CSV_LAYOUT = CsvLayout(
    "songs", "mid,song_id,title,release,artist_name,year", DELIVERED_SONGS
)

SKIPPED = "skipped"
ACCEPTED = "accepted"


@dataclass(frozen=True)
class Delivery:
    """Parsed lines with typed fields and a ``verdict``: skipped, accepted or a rejection reason."""

    lines: DataFrame
    layout: CsvLayout

    @classmethod
    def parse(cls, lines: DataFrame, layout: CsvLayout) -> "Delivery":
        """Parse and validate each line independently, so that files are splittable.

        Headers and empty lines are skipped. Rejection reasons are ``layout`` (malformed quoting or
        wrong field count), ``row_id`` (missing or invalid) and ``number`` (invalid numeric field).
        """
        schema, line = layout.schema, F.col("line_text")
        raw_columns = {
            f"{n}_text": unquote_csv_field(F.get("fields", i))
            for i, n in enumerate(schema.names)
        }
        typed_columns = {
            f.name: _parse_numeric(F.col(f"{f.name}_text"), f.dataType) for f in schema
        }
        status = (
            F.when(line.isin("", layout.header), SKIPPED)
            .when(~F.array_size("fields").eqNullSafe(len(schema)), "layout")
            .when(F.isnull(schema[0].name), "row_id")
        )
        for field in schema[1:]:
            if field.dataType != StringType():
                is_invalid_number = F.isnotnull(f"{field.name}_text") & ~is_finite(
                    F.col(field.name)
                )
                status = status.when(is_invalid_number, "number")
        typed_lines = (
            lines.withColumn("fields", split_csv_line(line))
            .withColumns(raw_columns)
            .withColumns(typed_columns)
        )
        parsed = pushdown_barrier(
            status.otherwise(ACCEPTED).alias("verdict"), *map(F.col, typed_columns)
        )
        return cls(typed_lines.select("line_id", "file_name", line, parsed), layout)

    def pinned(self) -> "Delivery":
        """Checkpoint the parsed lines for reuse, keeping the raw text only for rejected lines."""
        rejected_text = F.when(_is_rejected(), F.col("line_text"))
        return Delivery(
            checkpoint_to_parquet(self.lines.withColumn("line_text", rejected_text)),
            self.layout,
        )

    def records(self) -> DataFrame:
        """Return ``line_id`` and the schema fields of each accepted line."""
        accepted = self.lines.filter(F.col("verdict") == ACCEPTED)
        return accepted.select("line_id", *self.layout.schema.names)

    def rejects(self) -> DataFrame:
        """Return the rejected lines with their raw text and rejection ``reason``."""
        return self.lines.filter(_is_rejected()).select(
            self._label(),
            "line_id",
            "file_name",
            "line_text",
            F.col("verdict").alias("reason"),
        )

    def audit(self) -> DataFrame:
        """Return per-file counts of lines by status and of lines duplicating an earlier row id."""
        is_accepted = F.col("verdict") == ACCEPTED
        row_id = F.when(is_accepted, F.col(self.layout.schema[0].name)).alias("row_id")
        row_id_counts = checkpoint_to_parquet(
            self.lines.groupBy("file_name", row_id).agg(
                F.min("line_id").alias("first_line"),
                F.count("*").alias("line_count"),
                F.count_if(F.col("verdict") == SKIPPED).alias(SKIPPED),
                F.count_if(_is_rejected()).alias("rejected"),
                F.count_if(is_accepted).alias(ACCEPTED),
            )
        )
        first_seen_counts = (
            first_per_key(row_id_counts, "row_id", ["first_line"])
            .groupBy("file_name")
            .count()
        )
        count_columns = ["line_count", SKIPPED, "rejected", ACCEPTED]
        file_counts = row_id_counts.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        duplicate_count = F.col(ACCEPTED) - F.coalesce("count", F.lit(0))
        return file_counts.join(first_seen_counts, "file_name", "left").select(
            self._label(),
            "file_name",
            *count_columns,
            duplicate_count.alias("repeated_ids"),
        )

    def _label(self) -> Column:
        return F.lit(self.layout.name).alias("delivery")


def _is_rejected() -> Column:
    return ~F.col("verdict").isin(SKIPPED, ACCEPTED)


def _parse_numeric(text: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return text
    return (
        parse_number(text)
        if data_type == DoubleType()
        else parse_integer(text, data_type)
    )
