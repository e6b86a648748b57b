"""Bin-pack tokenized documents into as few fixed-length training sequences as possible.

Spark tokenizes and splits the documents, then counts the pieces and assigns them to sequences. Only
the histogram of piece lengths is collected for the planner, so the corpus is packed globally.
"""

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from playmill.llm.batches import Batches, as_lists, run_indices, slices, run_offsets
from playmill.llm.bin_plan import plan_bins
from playmill.llm.frames import (
    broadcast_with_code,
    doc_id,
    store_with_row_ids,
    text_or_empty,
)
from playmill.llm.tokenizing import Encoder
from playmill.operators.lookup import Dimension, attach
from playmill.operators.ordering import add_row_numbers
from playmill.runtime import create_summary_df
from playmill.schemas import build_schema

# Bytes of text a task tokenizes per batch.
SLICE_BYTES = 4 * 2**20

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_SLOT_FIELDS = (
    "length",
    "first_place",
    "end_place",
    "per_sequence",
    "first_sequence",
    "offset",
)
_SLOT_SCHEMA = build_schema(**dict.fromkeys(_SLOT_FIELDS, LongType()))


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int,
    by_word: bool = False,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize rows (doc_id, text), append ``eos_token_id``, and split any exceeding ``capacity``.

    Returns per piece: doc_id, piece (zero-based index), start (token offset in the document),
    length, ids_crc32 (checksum of the ids as little-endian 32-bit integers) and, if ``with_ids``,
    the token ids. Every piece but a document's last is full. See ``Encoder`` for ``by_word``.

    Null or empty text yields only the EOS token. Duplicate rows and null ids are processed like any
    other row. Other columns are ignored. The tokenizer is broadcast, so executors do not need
    access to the file.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = broadcast_with_code(docs.sparkSession, Encoder(tokenizer_json, by_word))

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, counts = encoder.value.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_token_id)
            counts = counts + 1
            piece_counts = -(-counts // capacity)
            doc_indices = run_indices(piece_counts)
            piece_indices = (
                np.arange(len(doc_indices)) - run_offsets(piece_counts)[doc_indices]
            )
            lengths = np.minimum(
                counts[doc_indices] - piece_indices * capacity, capacity
            )
            piece_tokens = np.split(
                ids.astype("<u4", copy=False), run_offsets(lengths)[1:]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids_crc32": np.fromiter(map(zlib.crc32, piece_tokens), np.int64),
                    **(
                        {"ids": as_lists(ids.view(np.int32), lengths)}
                        if with_ids
                        else {}
                    ),
                }
            )

    schema = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    return docs.select(doc_id(), text_or_empty()).mapInArrow(tokenize_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (doc_id, piece, length) a ``sequence_id`` and an ``offset`` within it.

    Sequences are filled contiguously from 0. Ties in length are broken by id, so results are
    deterministic; duplicate rows are placed separately. Raises ValueError if a length is null or
    outside [1, ``capacity``]. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    other columns are preserved.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length"
    )
    rows = store_with_row_ids(rows, "number")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    length_col = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in rows.groupBy(length_col).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )

    slots = list(_iter_slots(histogram))
    slots_df = create_summary_df(pieces.sparkSession, slots, _SLOT_SCHEMA)
    rows = add_row_numbers(
        rows, ["length", "row.doc_id", "row.piece", "number"], "place"
    )
    joined_df = attach(
        rows, Dimension.counted(slots_df, "length", len(slots)), how="inner"
    )
    return joined_df.filter("first_place <= place AND place < end_place").selectExpr(
        "row.*",
        "first_sequence + (place - first_place) DIV per_sequence AS sequence_id",
        "offset + (place - first_place) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, ids, doc_ids and offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) ids",
            "parts.doc_id doc_ids",
            "parts.offset offsets",
        )
    )


def _iter_slots(histogram: np.ndarray) -> Iterator[dict[str, int]]:
    """Yield the sequence assignment for each row-number range, with pieces sorted by length."""
    next_row = run_offsets(histogram).tolist()
    sequence_id = 0
    for pattern in plan_bins(histogram):
        offset = 0
        for length, per_sequence in pattern.contents:
            end_row = next_row[length] + per_sequence * pattern.bins
            yield dict(
                zip(
                    _SLOT_FIELDS,
                    (
                        length,
                        next_row[length],
                        end_row,
                        per_sequence,
                        sequence_id,
                        offset,
                    ),
                )
            )
            next_row[length], offset = end_row, offset + per_sequence * length
        sequence_id += pattern.bins
