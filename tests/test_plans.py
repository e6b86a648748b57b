"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from playmill.plans import baselines, blends, profiles, recommendations
from tests.support import get_physical_plan

NUMERIC_COLUMNS = {"newuserid", "newsongid", "listen_count"}


def get_plan_operators(df):
    """Return the physical plan's operator names, from the root down to the scans."""
    tree = get_physical_plan(df).partition("\n\n")[0]
    return re.findall(r"^[ :+\-*]*([A-Z]\w+)", tree, flags=re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (profiles.play_totals, {"listen_count"}),
        (profiles.distinct_counts, {"newuserid", "newsongid"}),
        (profiles.popular_songs, NUMERIC_COLUMNS),
        (baselines.song_baseline, NUMERIC_COLUMNS),
        (baselines.global_baseline, {"tid", *NUMERIC_COLUMNS}),
        (recommendations.score_plays, {"tid", "features", *NUMERIC_COLUMNS}),
    ],
)
def test_scans_prune_unused_columns(spark, sample, query, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(query(spark, sample))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    "query", [baselines.global_baseline, recommendations.score_plays]
)
def test_small_lookups_do_not_shuffle_plays(spark, sample, query):
    assert "Exchange" not in get_plan_operators(query(spark, sample))


@pytest.mark.parametrize(
    "query",
    [
        recommendations.top_songs_per_user,
        blends.blend_recommendations,
        blends.top_three_per_user,
    ],
)
def test_recommendations_are_blended_and_ranked_without_shuffle(spark, sample, query):
    operators = get_plan_operators(query(spark, sample))
    after_search = operators[: operators.index("MapInArrow")]
    assert set(after_search) <= {"AdaptiveSparkPlan", "Project", "Filter", "Generate"}
    assert operators.count("MapInArrow") == 1


def test_user_filter_is_pushed_down_to_scan(spark, sample):
    plan = get_physical_plan(blends.one_user_recommendations(spark, sample, user=299))
    assert re.search(r"PushedFilters: .*EqualTo\(newuserid,299\)", plan)
