"""Train the toxic and non-toxic compression dictionaries from labelled texts.

Zstandard's built-in trainer selects frequent content, which is the same in both classes. Instead,
the toxic dictionary holds the most discriminative windows of each toxic text. The non-toxic one
holds the most frequent non-toxic windows, plus those the toxic dictionary would compress too well.

Long texts contain many incidental words, so each word is weaker evidence for the label than a word
in a short text. Down-weighting them is what makes a few hundred labels sufficient.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmill.functions.columns import explode_rows
from playmill.llm.batches import as_lists, byte_lengths
from playmill.llm.compression_model import (
    Dictionaries,
    compressed_sizes,
    build_dictionary,
    extract_windows,
)
from playmill.llm.frames import store
from playmill.operators.lookup import Dimension, attach

# Maximum windows per dictionary. Half of the non-toxic entries are chosen to resemble toxic ones.
DICTIONARY_WINDOWS = 8000
# Longer windows are scored but excluded from the dictionaries, which bounds the model size.
MAX_ENTRY_BYTES = 128
# Each toxic text contributes the windows that score at least this fraction of its top score.
MERIT_SHARE = 0.8
# Number of distinct windows in a text at which each window's weight drops to one half.
HALF_WEIGHT_WINDOWS = 500
# Weights are quantised to multiples of 1 / WEIGHT_STEPS so that sums do not depend on row order.
WEIGHT_STEPS = 2**10
# Z-score by which a form must be over-represented in toxic texts to count as discriminative.
CONFIDENCE = 2.0
# The form's toxic to non-toxic likelihood ratio must also exceed this value.
DISCRIMINATIVE_ODDS = 10
# Prefix lengths used as stems, so that a rare word inherits the score of a stem it shares.
STEM_LENGTHS = range(3, 8)


def train_dictionaries(sample: DataFrame, num_splits: int) -> list[Dictionaries]:
    """Train dictionaries for each split s on rows (number, fold, toxic, text), holding out fold s."""

    @F.arrow_udf("array<string>")
    def tokenise(texts: pa.Array) -> pa.Array:
        windows = extract_windows(texts)
        return as_lists(
            windows.vocabulary.cast(pa.string()).take(windows.codes), windows.counts
        )

    windows = F.array_distinct(tokenise("text")).alias("windows")
    texts = store(sample.select("number", "fold", "toxic", windows))
    counts = store(_count_forms(texts, num_splits))
    toxic_windows = store(_select_toxic_windows(texts, counts))
    toxic = _build_dictionary_contents(toxic_windows, num_splits)
    non_toxic = _build_dictionary_contents(
        _select_non_toxic_windows(counts, toxic_windows, toxic), num_splits
    )
    return list(map(Dictionaries, toxic, non_toxic))


def _window_forms(window: Column) -> Column:
    """Return a window's forms: the full window, marked by a trailing space, and its shorter stems."""
    stems = (F.substring(window, 1, length) for length in STEM_LENGTHS)
    max_stems = F.greatest(F.length(window) - STEM_LENGTHS[0], F.lit(0))
    return F.slice(F.array(F.concat(window, F.lit(" ")), *stems), 1, 1 + max_stems)


def _count_forms(texts: DataFrame, num_splits: int) -> DataFrame:
    """Compute each form's weighted count in toxic and non-toxic texts, per split."""
    steps = F.ceil(WEIGHT_STEPS / (1 + F.size("windows") / HALF_WEIGHT_WINDOWS))
    weighted = texts.withColumn("weight", steps / WEIGHT_STEPS)
    weighted = weighted.select(
        "toxic", "fold", "weight", F.explode("windows").alias("window")
    )

    def sum_weights(condition: Column, split: int) -> Column:
        return F.sum(
            F.when(condition & (F.col("fold") != split), F.col("weight")).otherwise(0)
        )

    per_split = (
        F.struct(
            F.lit(split).alias("split"),
            sum_weights(F.col("toxic"), split).alias("in_toxic"),
            sum_weights(~F.col("toxic"), split).alias("in_ordinary"),
        )
        for split in range(num_splits)
    )
    forms = weighted.withColumn(
        "form", F.explode(_window_forms(F.col("window")))
    ).groupBy("form")
    return forms.agg(F.array(*per_split).alias("splits")).select(
        "form", F.inline("splits")
    )


def _select_toxic_windows(texts: DataFrame, counts: DataFrame) -> DataFrame:
    hits = F.col("in_toxic")
    misses = F.col("in_ordinary")
    base_rate = (
        counts.agg(F.try_divide(F.sum(hits), F.sum(hits + misses))).first()[0] or 0.0
    )
    # Lower bound of the Wilson score interval for the toxic fraction of the form's weight.
    std_dev = F.sqrt(F.try_divide(hits * misses, hits + misses) + CONFIDENCE**2 / 4)
    lower_bound = (hits + CONFIDENCE**2 / 2 - CONFIDENCE * std_dev) / (
        hits + misses + CONFIDENCE**2
    )
    has_high_odds = hits * (1 - base_rate) > DISCRIMINATIVE_ODDS * base_rate * misses
    toxic_forms = counts.filter((hits > 1) & has_high_odds & (lower_bound > base_rate))
    toxic_forms = Dimension.measured(
        toxic_forms.select("form", "split", lower_bound.alias("merit")), "form"
    )

    candidates = texts.filter("toxic").select(
        "number", "fold", F.explode("windows").alias("window")
    )
    candidates = candidates.withColumn(
        "form", F.explode(_window_forms(F.col("window")))
    )
    candidates = attach(candidates, toxic_forms, how="inner").filter("fold != split")
    max_score = F.max("merit").alias("merit")
    candidates = candidates.groupBy("split", "number", "window").agg(max_score)
    threshold = MERIT_SHARE * F.max("merit").over(Window.partitionBy("split", "number"))
    selected = (
        candidates.withColumn("bar", threshold)
        .filter("merit >= bar")
        .groupBy("split", "window")
    )
    return _select_top_windows(selected.agg(max_score), ["split"], DICTIONARY_WINDOWS)


def _select_non_toxic_windows(
    counts: DataFrame, toxic_windows: DataFrame, toxic_dicts: list[bytes]
) -> DataFrame:
    @F.arrow_udf("bigint")
    def toxic_savings(splits: pa.Array, windows: pa.Array) -> pa.Array:
        savings = byte_lengths(windows)
        for split, content in enumerate(toxic_dicts):
            in_split = splits.to_numpy() == split
            savings[in_split] -= compressed_sizes(windows.filter(in_split), content)
        return pa.array(savings)

    full_words = counts.filter(F.col("form").endswith(" ") & (F.col("in_ordinary") > 0))
    full_words = full_words.withColumn("window", F.rtrim("form"))
    full_words = full_words.join(
        F.broadcast(toxic_windows), ["split", "window"], "left_anti"
    )
    full_words = full_words.withColumn("savings", toxic_savings("split", "window"))
    frequent = {"kind": F.lit("frequent"), "merit": F.log("in_ordinary")}
    hard_negatives = {
        "kind": F.lit("alike"),
        "merit": F.log("in_ordinary") + F.col("savings"),
    }
    candidates = full_words.select(
        "split", "window", explode_rows(frequent, hard_negatives)
    )
    return _select_top_windows(candidates, ["split", "kind"], DICTIONARY_WINDOWS // 2)


def _select_top_windows(windows: DataFrame, keys: list[str], limit: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("merit"), "window")
    )
    entries = windows.filter(F.octet_length("window") <= MAX_ENTRY_BYTES)
    return entries.withColumn("place", rank).filter(F.col("place") <= limit)


def _build_dictionary_contents(top_windows: DataFrame, num_splits: int) -> list[bytes]:
    """Build one dictionary per split, with top-ranked windows last, where matches are cheapest."""
    rows = sorted(
        top_windows.select("place", "window", "split").collect(), reverse=True
    )
    return [
        build_dictionary(row.window for row in rows if row.split == split)
        for split in range(num_splits)
    ]
