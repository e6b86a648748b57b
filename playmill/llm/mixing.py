"""Mix sources to target weights using systematic sampling, entirely in Spark SQL.

Each source's expected copy counts are accumulated into a running sum with one random offset. A
document is sampled once for each integer its interval crosses, so its copy count is its expected
count rounded up or down. Documents are sorted by size, so a source's sampled word count differs
from its target by at most roughly its largest document. The running sum is computed over ranges
with equal row counts, which spreads a large source across many tasks.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.llm.frames import doc_id, store, store_with_row_ids, text_or_empty
from playmill.operators.lookup import Dimension, attach
from playmill.operators.ordering import add_row_numbers, add_running_sum

# Maps a source's name and zero-based rank (code point order, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Fixed-point scale for expected copy counts, so that sums do not depend on summation order.
STEPS_PER_COPY = 2**24


def cycling_weights(*weights: float) -> Weights:
    """Assign ``weights`` to sources in round-robin order."""
    return lambda _, rank: F.get(
        F.lit(list(weights)), (rank % len(weights)).cast("int")
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def get_weight(source: Column, _: Column) -> Column:
        weight_map = F.create_map(
            *(F.lit(part) for pair in weights.items() for part in pair)
        )
        return F.coalesce(F.try_element_at(weight_map, source), F.lit(default))

    return get_weight


@dataclass(frozen=True)
class MixSettings:
    """Settings that split ``share`` times the corpus word count across sources by ``weights``.

    Each source is capped at ``max_repeats`` times its own word count, and any shortfall is
    redistributed to the other sources.
    """

    weights: Weights
    share: float = 1.0
    max_repeats: int = 2
    seed: int = 0


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute how many copies of each row (doc_id, text, source) to sample.

    Returns per row: doc_id, size (word count), source_size, target (the source's target word
    count), taken (size times copies), copies and source. Results are deterministic regardless of
    partitioning.

    Null text has size 0, and long text is never truncated. A null source is treated as its own
    source. Sources with no words or no positive weight get zero copies. Ties in size are broken by
    a hash of the id, and duplicate rows are sampled separately. Other columns are ignored.
    """
    sampled_df = _sample_copies(
        store_with_row_ids(docs.select(*_sizing_columns()), "number"), settings
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return sampled_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Resample rows according to :func:`plan_mix`, preserving all columns regardless of name."""
    rows = store_with_row_ids(docs.select(F.struct("*").alias("row")), "number")
    projected_df = rows.select("number", "row.doc_id", "row.text", "row.source")
    doc_sizes = store(projected_df.select("number", *_sizing_columns()))
    copy_counts = store(
        _sample_copies(doc_sizes, settings)
        .filter("copies > 0")
        .select("number", "copies")
    )
    sampled_df = attach(rows, Dimension.measured(copy_counts, "number"), how="inner")
    return sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _sizing_columns() -> list[Column]:
    source = F.col("source").cast("string")
    # Non-null join key that preserves the source sort order, with nulls last.
    key = F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    return [
        doc_id(),
        source.alias("source"),
        key.alias("key"),
        word_count.alias("size"),
    ]


def _sample_copies(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    rows = attach(
        doc_sizes,
        Dimension.measured(store(_compute_source_targets(doc_sizes, settings)), "key"),
    )
    sort_keys = [
        "key",
        "size",
        F.xxhash64("doc_id", F.lit(settings.seed)),
        "doc_id",
        "number",
    ]
    cumulative_df = add_running_sum(rows, sort_keys, "expected", "reached")
    interval_end = "reached + shift"
    interval_start = "reached + shift - expected"
    copies = F.expr(
        f"({interval_end}) DIV {STEPS_PER_COPY} - ({interval_start}) DIV {STEPS_PER_COPY}"
    )
    return cumulative_df.withColumn("copies", copies)


def _compute_source_targets(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute each source's target, ``expected`` steps per document and running-sum ``shift``."""
    sources = doc_sizes.groupBy("key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    weight = settings.weights(F.col("source"), F.col("place")).cast("double")
    sources = add_row_numbers(sources, ["key"], "place").withColumns(
        {
            "weight": F.greatest(weight, F.lit(0.0)),
            "cap": F.col("source_size") * settings.max_repeats,
        }
    )
    target = F.least(
        "cap", F.col("weight") * _words_per_weight(sources, settings.share)
    )
    sampling_rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    expected = F.round(sampling_rate * STEPS_PER_COPY).cast("bigint")
    sources = sources.withColumns(
        {"target": target, "expected": expected, "steps": expected * F.col("documents")}
    )
    offset = F.pmod(F.xxhash64("key", F.lit(settings.seed)), F.lit(STEPS_PER_COPY))
    shift = offset - (F.col("steps_so_far") - F.col("steps"))
    sources = add_running_sum(sources, ["key"], "steps", "steps_so_far")
    return sources.select(
        "key", "source_size", "target", "expected", shift.alias("shift")
    )


def _words_per_weight(sources: DataFrame, share: float) -> float:
    """Compute words per unit weight, redistributing shortfalls until no new source hits its cap."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= F.col("weight") * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped
