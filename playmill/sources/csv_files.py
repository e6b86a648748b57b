"""CSV I/O: line-by-line ingestion of raw files, and lossless export and import."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from playmill.operators.lookup import Dimension, attach
from playmill.operators.ordering import add_running_sum
from playmill.runtime import checkpoint_to_parquet

# RFC 4180 quoting. Spark's defaults would trim whitespace, treat backslashes and NUL characters
# as escapes and rewrite line breaks inside values.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task reads each), so keep exported files small.
ROWS_PER_EXPORT_FILE = 500_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as rows of ``line_id``, ``file_name`` and ``line_text``.

    Line IDs run consecutively from 0 across files in path order, regardless of input splits.
    """
    split_key = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "split"
    )
    lines_df = checkpoint_to_parquet(
        spark.read.text(path, recursiveFileLookup=True).select(
            split_key,
            F.monotonically_increasing_id().alias("position"),
            "_metadata.file_name",
            F.col("value").alias("line_text"),
        )
    )
    split_stats_df = lines_df.groupBy("split").agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    last_ids_df = add_running_sum(
        split_stats_df, ["split"], "lines", "last_id", start=-1
    )
    offsets_df = last_ids_df.select(
        "split", (F.col("last_id") - F.col("last")).alias("shift")
    )
    line_id = (F.col("position") + F.col("shift")).alias("line_id")
    joined_df = attach(lines_df, Dimension.measured(offsets_df, "split"))
    return joined_df.select(line_id, "file_name", "line_text")


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory. Empty strings are written as nulls."""
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    normalized_df = df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in string_columns}
    )
    options = {
        **LOSSLESS_CSV_OPTIONS,
        "quoteAll": True,
        "maxRecordsPerFile": ROWS_PER_EXPORT_FILE,
    }
    normalized_df.write.options(**options).csv(path)


def import_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`export_csv` output, failing on a header mismatch or a malformed record."""
    reader = spark.read.schema(schema).options(**LOSSLESS_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
