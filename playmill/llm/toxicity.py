"""Toxicity scoring and filtering of documents using a pair of compression dictionaries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.functions.kernels.arrays import to_list_array, to_double_matrix
from playmill.llm.batches import Batches, slices
from playmill.llm.compression_model import (
    FEATURES,
    Dictionaries,
    ToxicityModel,
    extract_features,
    fit_weights,
)
from playmill.llm.dictionary_training import train_dictionaries
from playmill.llm.frames import (
    broadcast_with_code,
    doc_id,
    sha256,
    store,
    text_or_empty,
)
from playmill.llm.words import WordCache
from playmill.operators.lookup import Dimension, attach
from playmill.operators.ordering import rank_first_k_rows

CALIBRATION_FOLDS = 3
# Bytes of text that a task scores at a time.
SLICE_BYTES = 2 * 2**20


def train_toxicity(
    docs: DataFrame, labels: DataFrame, texts_per_label: int = 4000
) -> ToxicityModel:
    """Train a toxicity model on the ``docs`` (doc_id, text) that have ``labels`` (doc_id, toxic).

    Sampling is deterministic: each class uses the ``texts_per_label`` distinct texts with the
    lowest digests. Text is the model's only input. The weights are calibrated on out-of-fold
    compression gains.

    A text is toxic if any of its labels is positive. Null ids and labels are dropped. If there are
    no toxic examples, the model classifies every text as non-toxic.
    """
    doc_labels = labels.select(doc_id(), F.col("toxic").cast("boolean")).dropna()
    doc_labels = store(doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    digest = sha256(text_or_empty()).alias("digest")
    labelled_docs = attach(
        docs.select(doc_id(), "text"),
        Dimension.measured(doc_labels, "doc_id"),
        how="inner",
    )
    text_labels = store(
        labelled_docs.groupBy(digest).agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(text_labels.groupBy("toxic").count().collect())

    class_dfs = (text_labels.filter(condition) for condition in ("toxic", "NOT toxic"))
    sampled_digests = DataFrame.union(
        *(
            rank_first_k_rows(df, ["digest"], texts_per_label, "number")
            for df in class_dfs
        )
    )
    sample = docs.select(digest, text_or_empty()).join(
        F.broadcast(sampled_digests), "digest"
    )
    sample = sample.dropDuplicates(["digest"]).drop("digest")
    sample = store(sample.withColumn("fold", F.col("number") % CALIBRATION_FOLDS))
    *fold_dictionaries, full_dictionaries = train_dictionaries(
        sample, CALIBRATION_FOLDS + 1
    )

    out_of_fold = _extract_out_of_fold_features(sample, fold_dictionaries).toArrow()
    out_of_fold = out_of_fold.sort_by([("toxic", "ascending"), ("number", "ascending")])
    is_toxic = out_of_fold["toxic"].to_numpy().astype(bool)
    sample_weights = np.where(
        is_toxic, class_counts.get(True, 0), class_counts.get(False, 0)
    )
    sample_weights = sample_weights / np.where(
        is_toxic, is_toxic.sum(), (~is_toxic).sum()
    )
    weights = fit_weights(
        to_double_matrix(out_of_fold["features"], FEATURES), is_toxic, sample_weights
    )
    return ToxicityModel(full_dictionaries, weights)


def toxicity_probability(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return a column with the probability, from 0 to 1, that each row's ``text`` is toxic.

    Texts are compressed in full, without truncation. Null text is treated as empty, and identical
    texts get identical scores. No other column is read.
    """
    broadcast_state = broadcast_with_code(spark, (model, WordCache(pa.int64())))

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        model, cache = broadcast_state.value
        batches = slices([pa.record_batch({"text": texts})], "text", SLICE_BYTES)
        return pa.array(
            np.concatenate([model.chances(batch["text"], cache) for batch in batches])
        )

    return predict_probability(text_or_empty())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose :func:`toxicity_probability` is below ``threshold``, with all columns."""
    return docs.filter(toxicity_probability(docs.sparkSession, model) < threshold)


def _extract_out_of_fold_features(
    sample: DataFrame, fold_dictionaries: list[Dictionaries]
) -> DataFrame:
    def extract_partition_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        caches = [WordCache(pa.int64()) for _ in fold_dictionaries]
        for batch in slices(batches, "text", SLICE_BYTES):
            for fold, (dictionaries, cache) in enumerate(
                zip(fold_dictionaries, caches)
            ):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                features = to_list_array(
                    extract_features(held_out["text"], dictionaries, cache)
                )
                yield held_out.select(["number", "toxic"]).append_column(
                    "features", features
                )

    return sample.mapInArrow(
        extract_partition_features, "number int, toxic boolean, features array<double>"
    )
