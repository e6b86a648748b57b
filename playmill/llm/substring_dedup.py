"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A single corpus-wide merge would shuffle all the data on every pass. Instead, anchors partition the
work into task-sized merges while keeping identical windows together:

1. Distinct texts are split into bounded *chunks* (identified by the ``stretch`` column), and chunks
   into runs of windows that share an anchor. A run whose anchor occurs only once cannot repeat.
2. The remaining runs are shuffled to their anchor's *home* block, where it first occurs. The runs
   of a duplicated passage share a home block and are shuffled as one segment.
3. The segments' BWTs are merged per home block. Intervals of suffixes with a common prefix of a
   full window identify the repeats. Matching compares bytes; hashes are only used for partitioning.
4. A skewed anchor with too many runs for one merge is split across partial merges. Each emits one
   occurrence of every distinct window for another iteration, which anchors on the whole window.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmill.llm.anchors import AnchorFinder
from playmill.llm.batches import (
    Batches,
    byte_lengths,
    binary_to_numpy,
    slices,
    run_offsets,
    align_batches_to_groups,
)
from playmill.llm.bwt import find_repeated_windows
from playmill.llm.frames import (
    doc_id,
    join_skewed_groups,
    sha256,
    store,
    store_with_row_ids,
    text_or_empty,
)
from playmill.operators.lookup import OVERHEAD_BYTES, WORD_BYTES, Dimension, attach
from playmill.runtime import default_settings

# Number of windows per chunk, and per home block within a chunk.
WINDOWS_PER_CHUNK = 2**16
HOME_WINDOWS = 2**12
# Bytes of text that a task anchors or merges at a time, sized to fit in the CPU cache.
SLICE_BYTES = 2**16
# Per-task buffer size for reading and writing chunks; Parquet's defaults assume short rows.
BUFFER_BYTES = 2**23

_BUFFER_SETTINGS = {
    "parquet.block.size": str(BUFFER_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": str(BUFFER_BYTES // WINDOWS_PER_CHUNK),
}
_RUN_SCHEMA = "stretch bigint, anchor bigint, first int, end int, occurrences int"
_MATCH_SCHEMA = "digest binary, start bigint, end bigint, bytes binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 400, runs_per_merge: int = 256
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    For each input row (doc_id, text), returns ``doc_id``, the UTF-8 length ``n_bytes``, the maximal
    removed ``spans`` (start, end; zero-based, end-exclusive) and the ``kept`` bytes, which may
    begin or end mid-character. All occurrences are removed, including overlapping ones within a
    document. Matches never span document boundaries. ``runs_per_merge`` bounds per-task memory and
    does not affect the results.

    Null text is treated as empty, and texts are never truncated. Duplicate rows count as repeats of
    each other. Ids may be null and do not affect matching. Other columns are ignored.
    """
    if window < 1 or runs_per_merge < 4:
        raise ValueError("window must be positive, and runs_per_merge at least 4")
    content = text_or_empty().cast("binary")
    hashed_docs = docs.select(
        doc_id(), sha256(content).alias("digest"), content.alias("bytes")
    )
    with default_settings(docs.sparkSession, _BUFFER_SETTINGS):
        return _remove_spans(
            hashed_docs, _find_repeated_spans(hashed_docs, window, runs_per_merge)
        )


def _find_repeated_spans(
    docs: DataFrame, window: int, runs_per_merge: int
) -> DataFrame:
    """Return the spans (digest, start, end) to remove. Spans may overlap."""
    chunks = store_with_row_ids(_split_into_chunks(docs, window), "stretch")
    end = (F.col("start") + F.length("bytes")).alias("end")
    span_dfs = [chunks.filter("copies > 1").select("digest", "start", end)]

    for iteration in count():
        gram_size = window if iteration else (window + 1) // 2
        segments = _build_candidate_segments(
            chunks, window, gram_size, runs_per_merge, seed=iteration
        )
        merged = store(_merge_segments(segments, window))
        span_dfs.append(merged.filter(F.isnull("bytes")).drop("bytes"))
        unresolved = merged.filter(F.isnotnull("bytes")).drop("end")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, span_dfs)
        chunks = store_with_row_ids(unresolved, "stretch")


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its occurrence count in ``copies``.

    Duplicates are identified by digest. If their digests can be broadcast, only duplicated texts
    are shuffled and hash-aggregated. Otherwise all are, since a join would shuffle them all anyway.
    """
    copies = F.count("*").alias("copies")
    duplicates = store(
        texts.groupBy("digest").agg(copies).filter("copies > 1").select("digest")
    )
    duplicates = Dimension.measured(duplicates, "digest")
    if not duplicates.fits_broadcast:
        return texts.groupBy("digest", "bytes").agg(copies)
    unique_texts = attach(texts, duplicates, how="left_anti").withColumn(
        "copies", F.lit(1)
    )
    deduplicated = (
        attach(texts, duplicates, how="left_semi")
        .groupBy("digest", "bytes")
        .agg(copies)
    )
    return unique_texts.unionByName(deduplicated)


def _split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Split distinct texts into overlapping chunks so that each window is in exactly one chunk."""
    texts = _deduplicate_texts(
        docs.filter(F.length("bytes") >= window).select("digest", "bytes")
    )
    starts = F.sequence(F.lit(0), F.length("bytes") - window, F.lit(WINDOWS_PER_CHUNK))
    return texts.withColumn("start", F.explode(starts)).select(
        "digest",
        F.col("start").cast("bigint"),
        F.substring("bytes", F.col("start") + 1, WINDOWS_PER_CHUNK + window - 1).alias(
            "bytes"
        ),
        "copies",
    )


def _find_anchor_runs(
    chunks: DataFrame, window: int, gram_size: int, seed: int
) -> DataFrame:
    def find_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        finder = AnchorFinder(
            window, gram_size, SLICE_BYTES + WINDOWS_PER_CHUNK + window, seed
        )
        for batch in slices(batches, "bytes", SLICE_BYTES):
            data = binary_to_numpy(batch["bytes"], np.uint8)
            lengths = byte_lengths(batch["bytes"])
            runs = finder.runs(data, lengths, HOME_WINDOWS)
            yield pa.record_batch(
                {"stretch": batch["stretch"].take(runs.pop("text")), **runs}
            )

    return chunks.select("stretch", "bytes").mapInArrow(find_runs, _RUN_SCHEMA)


def _build_candidate_segments(
    chunks: DataFrame, window: int, gram_size: int, runs_per_merge: int, seed: int
) -> DataFrame:
    """Return segments that may repeat, keyed by ``merge``; ``is_part`` flags partial merges."""
    runs = store(_find_anchor_runs(chunks, window, gram_size, seed))
    block_id = F.expr(
        f"stretch * {WINDOWS_PER_CHUNK // HOME_WINDOWS} + first DIV {HOME_WINDOWS}"
    )
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("runs"),
        F.sum("occurrences").alias("total"),
        F.min(block_id).alias("home"),
    )
    candidates = join_skewed_groups(
        runs, store(anchors.filter("total > 1")), "anchor", "runs", "stretch"
    )
    # Round up to a power of two so that neighbouring anchors usually get the same split count.
    n_splits = F.pow(2, F.ceil(F.log2(F.ceil(F.col("runs") / runs_per_merge)))).cast(
        "bigint"
    )
    merge_key = F.xxhash64("home", n_splits, F.pmod(F.xxhash64("stretch"), n_splits))
    candidates = candidates.withColumns({"merge": merge_key, "is_part": n_splits > 1})

    # Gaps and islands: runs share a cumulative gap exactly when they are contiguous.
    window_spec = Window.partitionBy("stretch").orderBy("merge", "first")
    window_spec = window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative_gap = F.col("end") - F.sum(F.col("end") - F.col("first")).over(
        window_spec
    )
    candidates = candidates.withColumn("skipped", cumulative_gap)
    extents = candidates.groupBy("stretch", "merge", "is_part", "skipped")
    extents = store(
        extents.agg(F.min("first").alias("first"), F.max("end").alias("end"))
    )
    joined = attach(
        chunks, Dimension.measured(extents.drop("skipped"), "stretch"), how="inner"
    )
    return joined.selectExpr(
        "merge",
        "is_part",
        "digest",
        "start + first AS start",
        f"substring(bytes, first + 1, end - first + {window - 1}) AS bytes",
    )


def _merge_segments(segments: DataFrame, window: int) -> DataFrame:
    """Return repeated spans, plus unresolved spans from partial merges with their ``bytes``."""

    def merge_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(
            slices(batches, "bytes", SLICE_BYTES), ["merge"]
        ):
            data = binary_to_numpy(batch["bytes"], np.uint8)
            lengths = byte_lengths(batch["bytes"])
            is_repeated, is_first = find_repeated_windows(data, lengths, window)
            is_partial = np.repeat(
                batch["is_part"].to_numpy(zero_copy_only=False), lengths
            )
            yield _build_spans(batch, is_repeated, window, None)
            yield _build_spans(batch, is_first & is_partial, window, data)

    return (
        segments.repartition("merge")
        .sortWithinPartitions("merge")
        .mapInArrow(merge_partition, _MATCH_SCHEMA)
    )


def _build_spans(
    segments: pa.RecordBatch, mask: np.ndarray, window: int, data: np.ndarray | None
) -> pa.RecordBatch:
    """Convert runs of window starts in ``mask`` to spans, with their bytes if ``data`` is given."""
    starts, ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    offsets = run_offsets(byte_lengths(segments["bytes"]))
    # With single-byte windows, a run can cross a segment boundary and must be split there.
    boundaries = offsets[1:][mask[offsets[1:]] & mask[offsets[1:] - 1]]
    starts, ends = (
        np.sort(np.r_[starts, boundaries]),
        np.sort(np.r_[ends, boundaries]) + window - 1,
    )
    segment_idx = np.searchsorted(offsets, starts, side="right") - 1
    shift = (segments["start"].to_numpy() - offsets)[segment_idx]
    contents = [
        None if data is None else data[a:b].tobytes() for a, b in zip(starts, ends)
    ]
    return pa.record_batch(
        {
            "digest": segments["digest"].take(segment_idx),
            "start": starts + shift,
            "end": ends + shift,
            "bytes": pa.array(contents, pa.binary()),
        }
    )


def _remove_spans(docs: DataFrame, repeated_spans: DataFrame) -> DataFrame:
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans = store(repeated_spans.groupBy("digest").agg(sorted_spans))
    n_entries = spans.agg(F.sum(F.size("spans") + 2)).first()[0] or 0
    spans = Dimension(spans, "digest", n_entries * (OVERHEAD_BYTES + 2 * WORD_BYTES))

    def apply_removals(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes", 2**22):
            merged = [
                _merge_overlapping_spans(doc_spans or [])
                for doc_spans in batch["spans"].to_pylist()
            ]
            retained_bytes = list(
                map(_delete_byte_ranges, batch["bytes"].to_pylist(), merged)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": byte_lengths(batch["bytes"]),
                    "spans": pa.array(merged, _SPANS_TYPE),
                    "kept": pa.array(retained_bytes, pa.binary()),
                }
            )

    return attach(docs, spans).drop("digest").mapInArrow(apply_removals, _RESULT_SCHEMA)


def _merge_overlapping_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _delete_byte_ranges(content: bytes, spans: list[dict]) -> bytes:
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(content),
    ]
    return b"".join(
        content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
