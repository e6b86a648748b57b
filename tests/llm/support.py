"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "_metadata _salt block bytes copies digest kept key length locator node number offset piece "
    "place row score size start"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit_index}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls, empty and long texts, duplicate rows and IDs, and unusual whitespace."""
    duplicate_text = generate_text(1, 120)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "a"),
        (4, duplicate_text, "b"),
        (4, duplicate_text, "b"),
        (None, duplicate_text, "B"),
        (None, generate_text(2, 30), None),
        (5, duplicate_text.upper(), "é"),
        (6, "One", ""),
        (6, "two words", ""),
        (7, "two\nWORDS ", "a"),
        (8, "Ünïcode\u00a0stays É é 字 \U0001f600 nul\x00byte <|endoftext|>", "b"),
        (-(2**63), generate_text(3, 40_000), "a"),
        (2**63 - 1, "two words", "a"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding all ``CONFLICTING_COLUMNS``."""
    docs = make_dataframe(spark, [(*row, None)[:3] for row in rows], DOCUMENTS_SCHEMA)
    return with_conflicting_columns(docs).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def get_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component; ``edges`` are row index pairs."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(merged_nodes := components[dst])
            for node in merged_nodes:
                components[node] = components[src]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def run_sql(sql: str, data_dir: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
