"""Test that pruning to the highest votes yields the same top choices as a full aggregation."""

import random
from collections import Counter

import pytest

from postflow.models.recommendations import recommend_tags
from postflow.models.suggestions import suggest_tags
from postflow.operators.votes import top_choices
from tests.builders import create_table_df, create_df, stored
from tests.results import values


@pytest.fixture
def largest_join(spark, monkeypatch):
    """Return a function that reports the maximum output row count of any join in the test."""
    df_class, joined_dfs = type(spark.range(0)), []
    original_join = df_class.join

    def record_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(df_class, "join", record_join)
    return lambda: max(df.count() for df in joined_dfs)


@pytest.mark.parametrize(("limit", "paths"), [(1, "spark"), (3, "as_if_large")])
def test_top_choices_match_full_aggregation(request, spark, monkeypatch, limit, paths):
    monkeypatch.setattr("postflow.operators.votes.COMMON_VOTES", 300)
    request.getfixturevalue(paths)
    rng = random.Random(limit)
    base_scores = [rng.choice([0, 0, 1, 2, 9]) for _ in range(120)]
    votes = [
        (voter, choice, int(rng.paretovariate(1 + voter % 3)) - 1, base_scores[choice])
        for voter in range(30)
        for choice in rng.sample(range(120), rng.choice([1, 4, 13, 60, 120]))
    ]
    owners = [
        (n, rng.sample(range(32), rng.randrange(8)), 1 + n % 3) for n in range(400)
    ]
    listed_choices = [
        (owner, choice, base_scores[choice], owner % 2 == 0 or rng.random() < 0.5)
        for owner in range(400)
        for choice in rng.sample(range(120), rng.choice([0, 0, 5, 110, 120]))
    ]
    expected = []
    for owner, voters, divisor in owners:
        excluded = {
            choice: is_excluded
            for owner_id, choice, _, is_excluded in listed_choices
            if owner_id == owner
        }
        vote_totals = Counter(dict.fromkeys(excluded, 0))
        for voter, choice, vote, _ in votes:
            if voter in voters:
                vote_totals[choice] += vote // divisor
        ranked = sorted(
            (-vote_totals[n] - base_scores[n], n)
            for n in vote_totals
            if not excluded.get(n)
        )
        expected += [
            (owner, rank, choice) for rank, (_, choice) in enumerate(ranked[:limit], 1)
        ]
    top_choices_df = top_choices(
        create_df(spark, owners, "owner", "voters", "divisor"),
        create_df(spark, votes, "voter", "choice", "vote", "base"),
        limit,
        create_df(spark, listed_choices, "owner", "choice", "base", "barred"),
    )
    assert values(top_choices_df, "owner", "rank", "choice") == expected


def test_recommend_tags_avoids_join_explosion_on_rare_tags(spark, largest_join):
    posts = [
        *(stored(f"fan{n % 600}", hashtags="anchor") for n in range(6_000)),
        *(stored(f"fan{n}", hashtags=f"liked{n % 6},rare{n // 2}") for n in range(600)),
        *(
            stored(f"other{n % 6_000}", hashtags=f"usual{n % 50}")
            for n in range(18_000)
        ),
    ]
    result_df = recommend_tags(create_table_df(spark, "stored_posts", posts)).filter(
        "sender_username = 'fan0'"
    )
    assert values(result_df, "line_no", "hashtag") == [
        (n, f"liked{n}") for n in range(1, 6)
    ]
    assert largest_join() < 600 * 300 / 3


def test_suggest_tags_avoids_join_explosion_on_low_weight_votes(spark, largest_join):
    low_weight_votes = [("plain", f"rare{n}", 1 + n % 7, 1) for n in range(2_000)]
    votes = [*low_weight_votes, ("words", "stock", 500, 20), (None, "usual", None, 900)]
    model_df = create_df(spark, votes, "word", "hashtag", "vote", "usual_share")
    posts_df = create_table_df(
        spark, "stored_posts", [*(stored() for _ in range(200)), stored(content="new")]
    )
    suggested_tags = values(suggest_tags(posts_df, model_df), "suggested_hashtag")
    assert Counter(suggested_tags) == {"stock": 200, "usual": 1}
    assert largest_join() < 200 * 20
