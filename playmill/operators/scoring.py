"""Batch scoring with a model that is loaded once and cached on the executors."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.operators.factors import FactorModel, Factors
from playmill.operators.lookup import attach
from playmill.runtime import pin, task_count, run_concurrently
from playmill.schemas import FEATURES

VECTORS_PER_TASK = 1_000_000


class FactorLookup:
    """A model's user or song factors, cached for repeated lookups.

    Vectors within the broadcast limit are sorted by id, broadcast once and looked up by binary
    search. Larger tables are partitioned by id, cached and never reshuffled: each batch's distinct
    ids are shuffled to the cached partitions, which return only the matching vectors. Lost
    partitions are recomputed from the model.
    """

    def __init__(self, factors: Factors):
        self._factors = factors
        spark = factors.rows.sparkSession
        vectors_df = factors.rows.select(factors.key, FEATURES)
        self._tasks = task_count(spark, factors.max_rows, VECTORS_PER_TASK)
        self._shared = self._cached = None
        if factors.max_rows and factors.dimension().fits_broadcast:
            table = vectors_df.toArrow().sort_by(factors.key)
            lookup = np.asarray(table[factors.key]), table[FEATURES].combine_chunks()
            self._shared = spark.sparkContext.broadcast(lookup)
        else:
            self._cached = vectors_df.repartition(self._tasks, factors.key).persist()

    def attach(self, batch: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Add each row's factor vector as ``factors.column``, or null if its id is unknown.

        ``source``, if given, must contain the same ids as ``batch``.
        """
        key = self._factors.key
        broadcast_lookup = self._shared
        if broadcast_lookup is None:
            source = batch if source is None else source
            ids = (
                source.select(key)
                .distinct()
                .repartition(self._tasks, key)
                .hint("shuffle_hash")
            )
            matched = Factors.measured(
                pin(self._cached.join(ids, key, "left_semi")), key
            )
            return attach(batch, matched.dimension(), source=source)

        @F.arrow_udf(self._factors.rows.schema[FEATURES].dataType)
        def lookup_vectors(ids: pa.Array) -> pa.Array:
            sorted_ids, vectors = broadcast_lookup.value
            batch_ids = np.asarray(ids.fill_null(0))
            indices = np.searchsorted(sorted_ids, batch_ids)
            is_unknown = indices == np.searchsorted(sorted_ids, batch_ids, side="right")
            return vectors.take(
                pa.array(indices, mask=is_unknown | np.asarray(ids.is_null()))
            )

        return batch.withColumn(self._factors.column, lookup_vectors(key))

    def release(self) -> None:
        """Unpersist the vectors to free executor memory."""
        (self._shared or self._cached).unpersist()


class BatchScorer:
    """Scores batches, caching the most recent model until a different one is passed."""

    def __init__(self):
        self._model: FactorModel | None = None
        self._sides: list[FactorLookup] = []

    def score(self, model: FactorModel, batch: DataFrame) -> DataFrame:
        """Return the same result as ``model.score(batch)``, using cached factors."""
        if model is not self._model:
            self.release()
            builders = (
                partial(FactorLookup, factors) for factors in (model.users, model.songs)
            )
            self._sides, self._model = (
                run_concurrently(batch.sparkSession, *builders),
                model,
            )
        user_lookup, song_lookup = self._sides
        return model.score_joined(
            song_lookup.attach(user_lookup.attach(batch), source=batch)
        )

    def release(self) -> None:
        """Unpersist the cached model to free executor memory."""
        for lookup in self._sides:
            lookup.release()
        self._model, self._sides = None, []
