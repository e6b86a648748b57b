"""Generate top-k song and user recommendations from a factor model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.functions.kernels.cones import EXACT_COSINE
from playmill.functions.lists import unnest
from playmill.functions.measures import sum_or_zero
from playmill.operators.factors import FactorModel, Factors
from playmill.operators.ordering import rank_first_k_rows
from playmill.operators.search import MATCHES, VectorIndex
from playmill.runtime import pin
from playmill.schemas import COUNT, PREDICTION, SONG, SONG_RANK, USER

# Candidate songs generated per user; the final recommendation list is shorter.
DEFAULT_NUM_CANDIDATES = 20
DEFAULT_TOP_K = 10

SERVING_LIST_TYPE = f"array<struct<{SONG}:bigint,rating:double>>"

# Approximate search scales the width of each cone of song vectors by this factor.
APPROX_SEARCH_REACH = 0.6


def recommend_songs_for_users(
    users: Factors,
    songs: Factors,
    k: int = DEFAULT_NUM_CANDIDATES,
    heard: DataFrame | None = None,
    reach: float = EXACT_COSINE,
) -> DataFrame:
    """Return each user's top ``k`` songs with ``song_rank``, excluding the pairs in ``heard``.

    A ``reach`` below ``EXACT_COSINE`` trades recall for speed; see ``VectorIndex``.
    """
    return unnest(VectorIndex(songs, reach).search(users, k, heard), MATCHES, SONG_RANK)


def recommend_users_for_songs(
    songs: Factors, users: Factors, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each song's top ``k`` users with ``user_rank``."""
    return unnest(VectorIndex(users).search(songs, k), MATCHES, "user_rank")


def recommend_with_fallback(
    model: FactorModel, plays: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend songs for every user in ``plays``; cold-start users get the most popular songs."""
    user_ids = pin(plays.select(USER).dropna().distinct())
    model_recs = recommend_songs_for_users(model.users.only(user_ids), model.songs, k)

    popularity = (
        plays.dropna(subset=SONG).groupBy(SONG).agg(sum_or_zero(COUNT).alias("score"))
    )
    top_songs = rank_first_k_rows(popularity, [-F.col("score"), SONG], k, SONG_RANK)
    entries = (
        top_songs.agg(F.collect_list(F.struct(*top_songs.columns)))
        .scalar()
        .alias("entries")
    )
    cold_start_users = user_ids.join(model.users.rows, USER, "left_anti")
    fallback_recs = cold_start_users.select(USER, entries).select(
        USER, F.inline("entries")
    )
    return (
        model_recs.withColumnRenamed(PREDICTION, "score")
        .withColumn("basis", F.lit("model"))
        .unionByName(fallback_recs.withColumn("basis", F.lit("popular")))
    )


def serving_lists(
    users: Factors, songs: Factors, k: int = DEFAULT_NUM_CANDIDATES
) -> DataFrame:
    """Return one row per user with a ``recommendations`` array, empty if there are no songs."""
    matches = VectorIndex(songs).search(users, k)
    return matches.select(
        USER, F.col(MATCHES).cast(SERVING_LIST_TYPE).alias("recommendations")
    )
