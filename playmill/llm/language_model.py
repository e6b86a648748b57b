"""Score a corpus with an unpruned n-gram model trained on that corpus, at any scale.

The full model is never materialized on one node. Documents are batched into blocks. Each block
sends its distinct n-grams and their local training counts to shards range-partitioned by n-gram
hash, and the shards respond with corpus-wide counts. Each block then builds the part of the backoff
automaton reachable from its documents and uses it to score them.

Every block requests the most frequent n-grams, which skews their shards. When a shard has too many
requests for one task, *relays* pre-aggregate them, each sending one request for several blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.llm.automaton import END, BackoffAutomaton, TokenStream
from playmill.llm.batches import (
    Batches,
    to_binary_array,
    byte_lengths,
    group_start_mask,
    binary_to_numpy,
    slices,
    run_offsets,
)
from playmill.llm.frames import doc_id, store, store_with_row_ids, text_or_empty
from playmill.llm.words import split_words
from playmill.operators.lookup import Dimension, attach

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, held_out array<boolean>, lengths array<bigint>, tokens binary, "
    "hashes binary, all_tokens bigint, train_tokens bigint"
)
_REQUEST_SCHEMA = (
    "block bigint, shard bigint, ngrams binary, small binary, large binary"
)
_RESPONSE_SCHEMA = (
    "block bigint, shard bigint, small binary, large binary, seen_in_shard bigint"
)
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)
_END_HASH = np.uint64(1)
# Nearly all counts fit in one byte. This sentinel marks larger counts, which are stored separately.
_LARGE_COUNT_MARKER = 255


@dataclass(frozen=True)
class ModelSettings:
    """Settings for an n-gram model of the given ``order``.

    ``prior`` is the count at which a context gets the same weight as its backoff context, and
    ``added`` is the additive smoothing constant for unigrams. ``block_bytes``, ``shard_ngrams``
    and ``shard_requests`` limit per-task memory and do not affect the scores.
    """

    order: int = 3
    prior: float = 1000.0
    added: float = 0.1
    block_bytes: int = 4 * 2**20
    shard_ngrams: int = 1_000_000
    shard_requests: int = 2_000_000

    def __post_init__(self):
        if self.order < 1 or self.shard_requests < 2:
            raise ValueError("order must be positive, and shard_requests at least 2")


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Score all rows (doc_id, text) with a model trained on rows where ``held_out`` is false.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. N-grams are
    identified by 64-bit hashes. Returns per row: doc_id, held_out, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (unigram log10 probability) and score (log10 probability
    under the full model).

    Null or empty text yields only the end token, and long text is never truncated. Duplicate rows
    each count in training and scoring. A null ``held_out`` is treated as true. With no training
    rows, every token maps to the unknown token and scores 0. Other columns are ignored.
    """
    rows = docs.select(
        doc_id(), F.coalesce(held_out, F.lit(True)).alias("held_out"), text_or_empty()
    )

    def build_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        return map(_block, slices(batches, "text", settings.block_bytes))

    blocks = store_with_row_ids(rows.mapInArrow(build_blocks, _BLOCK_SCHEMA), "block")
    totals = blocks.agg(
        F.count("*"), F.sum("all_tokens"), F.sum("train_tokens")
    ).first()
    num_blocks, all_tokens, train_tokens = (total or 0 for total in totals)
    num_shards = max(1, ceil(all_tokens / settings.shard_ngrams))

    def compute_corpus_counts(length: int) -> DataFrame:
        counts_df = _compute_responses(
            _build_requests(blocks, length, num_shards),
            num_blocks,
            settings.shard_requests,
        )
        return counts_df.withColumn("length", F.lit(length))

    responses = [
        compute_corpus_counts(length) for length in range(1, settings.order + 1)
    ]
    shard_vocab_sizes = responses[0].select("shard", "seen_in_shard").distinct()
    vocab_size = shard_vocab_sizes.agg(F.sum("seen_in_shard")).first()[0] or 0

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, train_tokens, vocab_size, settings)

    responses = reduce(DataFrame.union, responses).drop("seen_in_shard")
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score, _SCORE_SCHEMA)
    )


def _block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize a batch of documents and encode it as a single block row."""
    words = split_words(pc.ascii_lower(batch["text"]))
    tokens = np.insert(words.codes + 1, np.r_[0, np.cumsum(words.counts)], END)
    lengths = words.counts + 1
    doc_columns = {
        "doc_ids": batch["doc_id"],
        "held_out": batch["held_out"],
        "lengths": lengths,
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(x)], x)
        for name, x in doc_columns.items()
    }
    # Byte-shuffle the tokens: grouping bytes by position compresses much better than raw integers.
    byte_planes = tokens.astype(np.int32).view(np.uint8).reshape(-1, 4).T
    row["tokens"] = [zstandard.compress(byte_planes.tobytes(), level=1)]
    row["hashes"] = [np.insert(words.hashes(), END, _END_HASH).tobytes()]
    row["all_tokens"] = [lengths.sum()]
    row["train_tokens"] = [
        lengths[~batch["held_out"].to_numpy(zero_copy_only=False)].sum()
    ]
    return pa.record_batch(row)


def _to_token_stream(block: pa.RecordBatch | pa.Table) -> TokenStream:
    byte_planes = np.frombuffer(
        zstandard.decompress(block["tokens"][0].as_py()), np.uint8
    )
    tokens = byte_planes.reshape(4, -1).T.ravel().view(np.int32)
    return TokenStream(tokens, binary_to_numpy(block["hashes"], np.uint64))


def _pack_counts(counts: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
    """Encode non-empty runs of counts, of the given ``sizes``, as two binary columns."""
    is_large = counts >= _LARGE_COUNT_MARKER
    large_sizes = np.add.reduceat(is_large, run_offsets(sizes), dtype=np.int64)
    return {
        "small": to_binary_array(
            np.minimum(counts, _LARGE_COUNT_MARKER).astype(np.uint8), sizes
        ),
        "large": to_binary_array(counts[is_large].astype(np.int64), large_sizes),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = binary_to_numpy(table["small"], np.uint8).astype(np.int64)
    counts[counts == _LARGE_COUNT_MARKER] = binary_to_numpy(table["large"], np.int64)
    return counts


def _build_requests(blocks: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Build a request per block and shard with the n-grams of ``length`` and their local counts."""
    hashes_per_shard = np.uint64((2**64 - 1) // num_shards)

    def generate_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            ngrams, counts = _count_local_ngrams(block, length)
            shard_ids, sizes = np.unique(ngrams // hashes_per_shard, return_counts=True)
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(shard_ids)),
                    "shard": shard_ids.astype(np.int64),
                    "ngrams": to_binary_array(ngrams, sizes),
                    **_pack_counts(counts, sizes),
                }
            )

    return blocks.mapInArrow(generate_requests, _REQUEST_SCHEMA)


def _compute_responses(
    requests: DataFrame, num_requesters: int, max_requests: int
) -> DataFrame:
    """Compute corpus-wide counts for each request, limiting tasks to about ``max_requests`` each."""
    if num_requesters <= max_requests:
        return store(
            requests.groupBy("shard").applyInArrow(
                _answer_shard_requests, _RESPONSE_SCHEMA
            )
        )
    requests = store(requests)
    skewed_shards = (
        requests.groupBy("shard")
        .count()
        .filter(F.col("count") > max_requests)
        .select("shard")
    )
    skewed_shards = Dimension.measured(store(skewed_shards), "shard")
    direct = attach(requests, skewed_shards, how="left_anti").groupBy("shard")

    num_relays = ceil(num_requesters / max_requests)
    relayed = attach(requests, skewed_shards, how="left_semi")
    relayed = store(
        relayed.withColumn("relay", F.pmod(F.xxhash64("block"), F.lit(num_relays)))
    )
    relayed = relayed.groupBy("relay", "shard")
    relay_responses = _compute_responses(
        relayed.applyInArrow(_merge_requests, _REQUEST_SCHEMA), num_relays, max_requests
    )
    cogrouped = relayed.cogroup(relay_responses.groupBy("block", "shard"))
    direct_responses = direct.applyInArrow(_answer_shard_requests, _RESPONSE_SCHEMA)
    return store(
        direct_responses.union(
            cogrouped.applyInArrow(_split_relay_response, _RESPONSE_SCHEMA)
        )
    )


def _count_local_ngrams(
    block: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's sorted distinct n-grams and their counts in its training documents."""
    end_positions, keys = next(
        islice(_to_token_stream(block).ngrams(), length - 1, None)
    )
    held_out = block["held_out"][0].values.to_numpy(zero_copy_only=False)
    is_train = np.r_[False, np.repeat(~held_out, block["lengths"][0].values)]
    train_ngrams, train_counts = np.unique(
        keys[is_train[end_positions]], return_counts=True
    )
    keys = np.sort(keys)
    ngrams = keys[group_start_mask(keys)]
    counts = np.zeros(len(ngrams), dtype=np.int32)
    counts[np.searchsorted(ngrams, train_ngrams)] = train_counts
    return ngrams, counts


def _answer_shard_requests(requests: pa.Table) -> pa.Table:
    """Aggregate one shard's n-gram counts and return the totals for each request."""
    _, ngram_indices, totals = _sum_ngram_counts(requests)
    return _build_response_table(
        requests, totals[ngram_indices], np.count_nonzero(totals)
    )


def _merge_requests(requests: pa.Table) -> pa.Table:
    """Pre-aggregate a relay's requests to one shard into a single request."""
    ngrams, _, totals = _sum_ngram_counts(requests)
    size = np.array([len(ngrams)])
    request_key = {"block": requests["relay"][:1], "shard": requests["shard"][:1]}
    return pa.table(
        {
            **request_key,
            "ngrams": to_binary_array(ngrams, size),
            **_pack_counts(totals, size),
        }
    )


def _split_relay_response(requests: pa.Table, answer: pa.Table) -> pa.Table:
    """Split the ``answer`` to a relay's merged request into one response per original request."""
    _, ngram_indices, _ = _sum_ngram_counts(requests)
    return _build_response_table(
        requests,
        _unpack_counts(answer)[ngram_indices],
        answer["seen_in_shard"][0].as_py(),
    )


def _sum_ngram_counts(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, each entry's index into them, and their total counts."""
    ngrams, ngram_indices = np.unique(
        binary_to_numpy(requests["ngrams"], np.uint64), return_inverse=True
    )
    return (
        ngrams,
        ngram_indices,
        np.bincount(ngram_indices, _unpack_counts(requests)).astype(np.int64),
    )


def _build_response_table(
    requests: pa.Table, counts: np.ndarray, seen_in_shard: int
) -> pa.Table:
    """Build the response rows. Counts are in request order, so the hashes can be omitted."""
    sizes = byte_lengths(requests["ngrams"]) // np.dtype(np.uint64).itemsize
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            **_pack_counts(counts, sizes),
            "seen_in_shard": np.full(len(sizes), seen_in_shard),
        }
    )


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    train_tokens: int,
    vocab_size: int,
    settings: ModelSettings,
) -> pa.Table:
    stream, responses = _to_token_stream(block), responses.sort_by("shard")
    counts = [
        _unpack_counts(responses.filter(pc.equal(responses["length"], length)))
        for length in range(1, settings.order + 1)
    ]
    unigram_counts = counts[0][np.unique(stream.hashes, return_inverse=True)[1]]
    unigram_probs = (unigram_counts + settings.added) / (
        train_tokens + settings.added * (vocab_size + 1)
    )
    log_probs = BackoffAutomaton(stream, counts, unigram_probs, settings.prior).read(
        stream.tokens
    )

    lengths = block["lengths"][0].values.to_numpy()
    starts = run_offsets(lengths) + 1
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "held_out": block["held_out"][0].values,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                unigram_counts[stream.tokens] > 0, starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[stream.tokens], starts
            ),
            "score": np.add.reduceat(log_probs, starts),
        }
    )
