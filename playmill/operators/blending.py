"""Blend factor model predictions with the baselines."""

from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from playmill.functions.lists import unnest
from playmill.operators.baselines import Baselines
from playmill.operators.factors import FactorModel
from playmill.operators.lookup import Dimension
from playmill.operators.recommending import DEFAULT_NUM_CANDIDATES
from playmill.operators.search import MATCHES, VectorIndex
from playmill.runtime import create_summary_df
from playmill.schemas import COUNT, PREDICTION, SONG, SONG_RANK, USER, build_schema

BLENDED_SCORE = "finalpredictions2"
WEIGHTS_SCHEMA = build_schema(
    term=StringType(), weight=DoubleType(), fitted_rows=LongType()
)

# Terms count as linearly dependent if their correlation matrix has an eigenvalue below this.
DEPENDENCE_TOLERANCE = 1e-10


def blended_score_columns(
    baselines: Baselines, match: Column | None = None
) -> dict[str, Column]:
    """Return expressions for the baseline and both blended scores. Requires a ``useravg`` column.

    ``prediction`` and ``songavg`` come from the ``match`` struct if given, else top-level columns.
    ``finalpredictions1`` sums two estimates of the same count, so it is only useful for ranking.
    ``finalpredictions2`` offsets the baseline by the prediction's deviation from the user's
    average, and stays on the scale of a listen count.
    """
    get_field = F.col if match is None else match.getField
    baseline = baselines.estimate(get_field("songavg"), F.col("useravg"))
    return {
        "globalbaseline": baseline,
        "finalpredictions1": baseline + get_field(PREDICTION),
        BLENDED_SCORE: baseline + (get_field(PREDICTION) - F.col("useravg")),
    }


class ScoreBlender:
    """Blends model and baseline scores for the model's top ``candidates`` songs per user.

    Users and songs without a baseline are dropped and not replaced. Averages are joined one-to-one
    to the vectors and carried through the search; joining them to the results instead would
    shuffle every recommendation, with heavy skew on a few popular songs.
    """

    def __init__(
        self,
        model: FactorModel,
        baselines: Baselines,
        candidates: int = DEFAULT_NUM_CANDIDATES,
    ):
        song_averages = baselines.averages(SONG).withColumn("was_played", F.lit(True))
        users = model.users.with_rows(
            model.users.rows.join(baselines.averages(USER), USER)
        )
        songs = model.songs.with_rows(
            model.songs.rows.join(song_averages, SONG, "left")
        )
        self._lists = VectorIndex(songs).search(users, candidates)
        self._baselines = baselines

    def scores(self) -> DataFrame:
        """Return the model's ``song_rank`` and all :func:`blended_score_columns` per user and song."""
        recommendations = unnest(self._lists, MATCHES, SONG_RANK).filter("was_played")
        score_columns = (
            score.alias(name)
            for name, score in blended_score_columns(self._baselines).items()
        )
        return recommendations.select(USER, SONG_RANK, SONG, PREDICTION, *score_columns)

    def best(self, k: int, keep_ties: bool = False) -> DataFrame:
        """Return each user's top ``k`` songs by blended score, nulls last, with a new ``song_rank``.

        Ties are broken by lowest song id; with ``keep_ties`` they share a rank and leave gaps, as
        in SQL ``RANK``. Each array is sorted within its row, which avoids a shuffle.
        """

        def to_sort_struct(match: Column) -> Column:
            score = blended_score_columns(self._baselines, match)[BLENDED_SCORE]
            return F.struct(
                F.coalesce(-score, F.lit(inf)).alias("order"),
                match[SONG].alias(SONG),
                match[PREDICTION].alias(PREDICTION),
                score.alias(BLENDED_SCORE),
            )

        played_matches = F.filter(MATCHES, lambda match: match["was_played"])
        sorted_lists = self._lists.select(
            USER,
            F.sort_array(F.transform(played_matches, to_sort_struct)).alias("songs"),
        )
        if keep_ties:
            cutoff = F.coalesce(F.get("songs", k - 1)["order"], F.lit(inf))
            top_songs = F.filter("songs", lambda song: song["order"] <= cutoff)
            rank = F.array_position("songs.order", F.col("song.order")).cast("int")
        else:
            top_songs = F.slice("songs", 1, k)
            rank = F.col("place") + 1
        recommendations = sorted_lists.select(
            "*", F.posexplode(top_songs).alias("place", "song")
        )
        return recommendations.select(USER, rank.alias(SONG_RANK), "song.*").drop(
            "order"
        )


def join_predictions_and_baselines(
    plays: DataFrame,
    model: FactorModel,
    baselines: Baselines,
    *extra_dimensions: Dimension
) -> DataFrame:
    """Add ``prediction``, ``songavg`` and ``useravg``; drop plays missing any of them or the count."""
    scored = model.score(plays, *baselines.dimensions(), *extra_dimensions)
    return scored.dropna(subset=[PREDICTION, "songavg", "useravg", COUNT])


def fit_weights(
    plays: DataFrame, model: FactorModel, baselines: Baselines
) -> DataFrame:
    """Fit least-squares weights for the prediction and both deviations; null if not unique.

    The fit needs only means and covariances, which are computed in a single pass.
    """
    terms = {
        PREDICTION: F.col(PREDICTION),
        "avgsongdiff": F.col("songavg") - baselines.mean,
        "avguserdiff": F.col("useravg") - baselines.mean,
    }
    column_names = [*terms, COUNT]
    num_rows, all_terms_vary, means, covariances = (
        join_predictions_and_baselines(plays, model, baselines)
        .withColumns(terms)
        .agg(
            F.count("*"),
            F.least(*(F.min(name) < F.max(name) for name in terms)),
            F.array(*map(F.avg, column_names)),
            F.array(
                *(
                    F.covar_pop(term, column)
                    for term in terms
                    for column in column_names
                )
            ),
        )
        .first()
    )
    covariances = np.reshape(covariances, (len(terms), len(column_names)))
    weights = (
        _solve_least_squares(np.array(means), covariances) if all_terms_vary else []
    )
    weights_by_term = dict(zip(["intercept", *terms], weights))
    return create_summary_df(
        plays.sparkSession,
        (
            {"term": t, "weight": weights_by_term.get(t), "fitted_rows": num_rows}
            for t in ["intercept", *terms]
        ),
        WEIGHTS_SCHEMA,
    )


def _solve_least_squares(means: np.ndarray, covariances: np.ndarray) -> list[float]:
    """Return the intercept and slopes, or ``[]`` for collinear terms. Inputs list the target last."""
    term_cov = covariances[:, :-1]
    target_cov = covariances[:, -1]
    stddevs = np.sqrt(np.diag(term_cov))
    if (
        np.linalg.eigvalsh(term_cov / np.outer(stddevs, stddevs))[0]
        < DEPENDENCE_TOLERANCE
    ):
        return []
    slopes = np.linalg.solve(term_cov, target_cov)
    return [means[-1] - slopes @ means[:-1], *slopes]
