"""Evaluate the models on held-out posts and on synthetic data with known patterns."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from postflow.catalog import discover_snapshot_jobs
from postflow.models.automation import score_automation
from postflow.models.contexts import build_context_vectors, find_similar_tags
from postflow.models.forecasts import forecast_tags
from postflow.models.post_types import train_type_model
from postflow.models.recommendations import recommend_tags
from postflow.models.segments import FEATURE_COLUMNS, segment_senders
from postflow.models.suggestions import train_tag_model
from postflow.models.topics import daily_topics
from postflow.models.training import TRAINING_CUTOFF, sent_before
from postflow.sources.snapshots import read_table
from tests.builders import DAY, HOUR, create_table_df, stored, write_snapshot
from tests.planted_rows import BOT_USERNAME, SECTORS, sector_of
from tests.results import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    tags_by_sender,
    get_distinct_tags,
    values,
)
from tests.running import parametrize_snapshots, spark_run


def split_train_test(data_dir):
    timestamped_posts = [
        post for post in read_table_rows(data_dir, "stored_posts") if post.send_time
    ]
    train_posts = [
        post for post in timestamped_posts if post.send_time < TRAINING_CUTOFF
    ]
    return train_posts, [
        post for post in timestamped_posts if post.send_time >= TRAINING_CUTOFF
    ]


def tehran_day(post):
    return post.send_time.astimezone(ZoneInfo("Asia/Tehran")).date()


@parametrize_snapshots("classify_post_type", "planted", "sample")
def test_type_classifier_beats_majority_class_baseline(rows, data_dir):
    text_posts = [
        post
        for post in read_table_rows(data_dir, "stored_posts")
        if post.content is not None
    ]
    train_ids = {
        post.post_id
        for post in split_train_test(data_dir)[0]
        if post.post_type is not None
    }
    class_counts = Counter(
        post.post_type for post in text_posts if post.post_id in train_ids
    )
    assert sorted(row.post_id for row in rows) == sorted(
        {post.post_id for post in text_posts} - train_ids
    )
    assert {row.predicted_type for row in rows} <= class_counts.keys()

    labeled_rows = [row for row in rows if row.post_type is not None]
    baseline_accuracy = mean(
        row.post_type == max(class_counts, key=class_counts.get) for row in labeled_rows
    )
    assert (
        mean(row.post_type == row.predicted_type for row in labeled_rows)
        >= baseline_accuracy + 0.03
    )


@pytest.mark.parametrize("types", [["reply"], ["reply", "reply", "twit"]])
def test_type_classifier_predicts_majority_class_without_informative_words(
    spark, types
):
    posts_df = create_table_df(
        spark, "stored_posts", [stored(post_type=post_type) for post_type in types]
    )
    assert set(
        values(train_type_model(posts_df).transform(posts_df), "predicted_type")
    ) == {"reply"}


@parametrize_snapshots("suggest_hashtags", "planted", "sample")
def test_suggestions_beat_most_frequent_tag_baseline(rows, data_dir):
    train_posts, test_posts = split_train_test(data_dir)
    tag_counts = Counter(
        tag
        for post in train_posts
        if post.content is not None
        for tag in get_distinct_tags(post)
    )
    tags_by_post = {
        post.post_id: get_distinct_tags(post)
        for post in test_posts
        if post.content is not None
    }
    assert sorted(row.post_id for row in rows) == sorted(tags_by_post)
    for row in rows:
        assert row.suggested_hashtag in tag_counts and row.has_tags == bool(
            tags_by_post[row.post_id]
        )
        assert row.is_hit == (
            row.suggested_hashtag in tags_by_post[row.post_id] if row.has_tags else None
        )
    baseline_hits = sum(
        max(tag_counts, key=tag_counts.get) in post_tags
        for post_tags in tags_by_post.values()
    )
    assert sum(bool(row.is_hit) for row in rows) >= 3 * baseline_hits


@pytest.mark.parametrize(
    ("job", "column"),
    [
        ("suggest_hashtags", "suggested_hashtag"),
        ("classify_post_type", "predicted_type"),
    ],
)
def test_predictions_are_null_without_training_data(spark, tmp_path, job, column):
    data_dir = write_snapshot(
        tmp_path, stored_posts=[stored(sent=20 * DAY, hashtags="a")]
    )
    assert values(discover_snapshot_jobs()[job](spark, data_dir), column) == [None]


@parametrize_snapshots("recommend_hashtags", "odd", "planted", "sample")
def test_recommends_five_unused_tags_per_sender(rows, data_dir):
    train_tags, test_tags = map(tags_by_sender, split_train_test(data_dir))
    known_tags = set().union(*train_tags.values())
    ranks_by_sender = defaultdict(list)
    for row in sorted(rows):
        ranks_by_sender[row.sender_username].append(row.line_no)
        assert row.hashtag in known_tags - train_tags[row.sender_username]
        assert row.used_later == (row.hashtag in test_tags[row.sender_username])
    assert len({(row.sender_username, row.hashtag) for row in rows}) == len(rows)
    assert ranks_by_sender == {
        sender: list(range(1, 6))[: len(known_tags - train_tags[sender])]
        for sender in train_tags
    }


@parametrize_snapshots("recommend_hashtags", "planted", "sample")
def test_recommendations_beat_popularity_baseline(rows, data_dir):
    train_tags, test_tags = map(tags_by_sender, split_train_test(data_dir))
    sender_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(sender_counts, key=lambda tag: (-sender_counts[tag], tag))
    baseline_hits = sum(
        len(
            test_tags[sender]
            & set([tag for tag in popular_tags if tag not in tags][:5])
        )
        for sender, tags in train_tags.items()
    )
    assert sum(row.used_later for row in rows) > baseline_hits


@parametrize_snapshots("forecast_hashtag_volume", "planted", "sample")
def test_forecasts_beat_daily_mean_baseline(rows, data_dir):
    forecast_start = TRAINING_CUTOFF.date()
    posts = [
        post for post in read_table_rows(data_dir, "stored_posts") if post.send_time
    ]
    tag_days = [
        (tag, tehran_day(post)) for post in posts for tag in get_distinct_tags(post)
    ]
    daily_counts = Counter(tag_days)
    train_counts = Counter(tag for tag, day in tag_days if day < forecast_start)
    training_days = (forecast_start - min(map(tehran_day, posts))).days
    expected = [
        (
            tag,
            day,
            daily_counts[tag, day],
            pytest.approx(train_counts[tag] / training_days),
        )
        for tag in sorted(train_counts)
        if train_counts[tag] >= 28
        for day in (forecast_start + timedelta(day_offset) for day_offset in range(14))
    ]
    assert [row[:4] for row in sorted(rows)] == expected
    assert min(row.forecast_posts for row in rows) >= 0
    forecast_mae = mean(abs(row.forecast_posts - row.actual_posts) for row in rows)
    assert forecast_mae < mean(
        abs(row.baseline_posts - row.actual_posts) for row in rows
    )


@parametrize_snapshots("forecast_hashtag_volume", "planted")
def test_held_out_posts_do_not_leak_into_forecasts(spark, rows, data_dir):
    train_df = read_table(spark, data_dir, "stored_posts").filter(
        sent_before(TRAINING_CUTOFF)
    )
    forecasts = values(forecast_tags(train_df), "hashtag", "send_day", "forecast_posts")
    assert forecasts == sorted(
        (row.hashtag, row.send_day, row.forecast_posts) for row in rows
    )


@parametrize_snapshots("sender_segments", "planted", "sample")
def test_segments_are_compact_and_assign_senders_to_nearest_centroid(rows):
    features = np.array([[row[name] for name in FEATURE_COLUMNS] for row in rows])
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [
            scaled_features[segments == segment_id].mean(axis=0)
            for segment_id in range(4)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.99
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= (
        scaled_features**2
    ).sum() / 2


def test_single_active_sender_gets_features_and_segment(spark):
    posts = [
        stored(sent=0, hashtags="a", content="12345678"),
        stored(sent=3.5 * HOUR, hashtags=",", content="\N{ROCKET}", post_type=None),
        stored(sent=-HOUR / 2, content=None, post_type="Twit"),
        stored(sent=None),
        stored("seldom"),
    ]
    [row] = collect_rows(segment_senders(create_table_df(spark, "stored_posts", posts)))
    assert tuple(row) == ("u1", 1 / 3, 1 / 3, 2 / 3, pytest.approx(np.log(4)), 0)


@parametrize_snapshots("discussion_topics", "planted")
def test_topics_match_sectors_and_daily_shares_sum_to_one(rows):
    counts_by_sectors = Counter()
    for row in rows:
        counts_by_sectors[
            frozenset(map(sector_of, row.leading_words.split(",")))
        ] += row.posts
    single_sector_counts = [
        counts_by_sectors[frozenset([sector])] for sector in SECTORS
    ]
    assert (
        min(single_sector_counts) > 0
        and sum(single_sector_counts) >= 0.9 * counts_by_sectors.total()
    )
    for day in {row.send_day for row in rows}:
        assert sum(row.share for row in rows if row.send_day == day) == pytest.approx(1)


@parametrize_snapshots("related_hashtags_by_context", "planted")
def test_same_sector_stocks_are_related_without_cooccurrence(rows):
    stock_rows = [row for row in rows if sector_of(row.hashtag)]
    assert len(stock_rows) == 30 * 5
    for row in stock_rows:
        assert sector_of(row.related_hashtag) == sector_of(row.hashtag)
        assert 0.3 < row.similarity <= 1 and row.posts_together == 0


def test_similar_tags_match_brute_force_nearest_neighbors(spark, large_snapshot):
    posts_df = read_table(spark, large_snapshot, "stored_posts")
    tags, vectors = zip(*build_context_vectors(posts_df).collect())
    tag_index = {tag: index for index, tag in enumerate(tags)}
    cosine_similarities = np.array(vectors) @ np.array(vectors).T
    np.fill_diagonal(cosine_similarities, -np.inf)
    top_similarities = -np.sort(-cosine_similarities)[:, :5]
    rows = collect_rows(find_similar_tags(posts_df))
    assert (
        len({(row.hashtag, row.related_hashtag) for row in rows})
        == len(rows)
        == top_similarities.size
    )
    for tag, rank, related_tag, similarity, _ in rows:
        assert similarity == pytest.approx(
            cosine_similarities[tag_index[tag], tag_index[related_tag]], abs=1e-6
        )
        assert similarity == pytest.approx(
            top_similarities[tag_index[tag], rank - 1], abs=1e-6
        )


@spark_run
def relations_amid_spam(spark):
    spam_posts = [
        stored(hashtags=",".join(f"t{n}" for n in range(300)), content="win")
        for _ in range(5)
    ]
    related_posts = [
        stored(hashtags=tag, content="dividend") for tag in ["a", "b"] * 5 + ["a,b"]
    ]
    posts = [
        *spam_posts,
        *related_posts,
        stored(hashtags="once"),
        *(stored() for _ in range(200)),
    ]
    return collect_rows(
        find_similar_tags(create_table_df(spark, "stored_posts", posts))
    )


def test_all_tags_get_neighbors_even_with_widely_shared_context_word(
    relations_amid_spam,
):
    nearest_by_tag = {
        row.hashtag: row for row in relations_amid_spam if row.line_no == 1
    }
    assert (len(nearest_by_tag), len(relations_amid_spam)) == (303, 303 * 5)
    assert nearest_by_tag["a"][2:] == ("b", pytest.approx(1), 1)
    assert nearest_by_tag["b"][2:] == ("a", pytest.approx(1), 1)
    assert nearest_by_tag["t7"][3:] == (pytest.approx(1), 5)


@spark_run
def types_told_apart(spark):
    rare_type_posts = [
        stored(post_type=f"t{n}", content=f"plain cue{n}")
        for n in range(40)
        for _ in range(9)
    ]
    posts_df = create_table_df(
        spark, "stored_posts", [*rare_type_posts, *(stored() for _ in range(5_000))]
    )
    return set(
        values(
            train_type_model(posts_df).transform(posts_df),
            "post_type",
            "predicted_type",
        )
    )


def test_type_classifier_learns_all_minority_classes(types_told_apart):
    assert types_told_apart == {
        (name, name) for name in ["twit", *(f"t{n}" for n in range(40))]
    }


@spark_run
def score_of_a_terse_robot(spark):
    rng = random.Random(1)
    send_times = [
        day * DAY + rng.randrange(9 * HOUR) for day in rng.choices(range(60), k=300)
    ]
    posts_df = create_table_df(
        spark,
        "stored_posts",
        [stored(sent=send_time, content="buy #abc now") for send_time in send_times],
    )
    return score_automation(posts_df).first().score


def test_bot_with_short_posts_is_flagged(score_of_a_terse_robot):
    assert score_of_a_terse_robot > 0.9


@spark_run
def forecasts_from_old_posts(spark):
    posts = [stored(sent=(day - 100) * DAY, hashtags="old") for day in range(30)]
    return values(
        forecast_tags(create_table_df(spark, "stored_posts", posts)), "forecast_posts"
    )


def test_forecasts_give_old_posts_reduced_nonzero_weight(forecasts_from_old_posts):
    assert len(forecasts_from_old_posts) == 14
    assert all(0 < forecast < 30 / 111 for forecast in forecasts_from_old_posts)


@spark_run
def untagged_themes(spark):
    rng = random.Random(1)
    texts = [
        " ".join(f"{topic}{rng.randrange(9)}" for _ in range(7)) for topic in "xy" * 200
    ]
    return collect_rows(
        daily_topics(
            create_table_df(spark, "stored_posts", [stored(content=t) for t in texts])
        )
    )


def test_topics_are_extracted_from_untagged_posts(untagged_themes):
    counts_by_topic = Counter()
    for row in untagged_themes:
        counts_by_topic[
            "".join({word[0] for word in row.leading_words.split(",")})
        ] += row.posts
    assert counts_by_topic == {"x": 200, "y": 200}


@spark_run
def tags_voted_for(spark):
    bank_posts = [
        stored(hashtags=f"bank{n}", content="loan") for n in range(20) for _ in range(6)
    ]
    posts_df = create_table_df(
        spark,
        "stored_posts",
        [*bank_posts, *(stored(hashtags="x") for _ in range(2_000))],
    )
    return train_tag_model(posts_df).filter("word = 'loan'").count()


def test_tag_model_retains_all_tags_associated_with_word(tags_voted_for):
    assert tags_voted_for == 20


@spark_run
def recommended_from_five_circles(spark):
    tag_groups = [",".join(f"c{group}_{n}" for n in range(41)) for group in range(5)]
    posts = [
        *(stored(f"fan{n}", hashtags=tag_groups[n % 5]) for n in range(25)),
        *(stored(f"fan{n % 25}", hashtags=f"c{n % 5}_0") for n in range(125)),
        *(stored(f"other{n % 300}", hashtags=f"popular{n % 30}") for n in range(1_500)),
        stored("new", hashtags=",".join(f"c{group}_0" for group in range(5))),
    ]
    recommendations_df = recommend_tags(
        create_table_df(spark, "stored_posts", posts), limit=200
    )
    return values(recommendations_df.filter("sender_username = 'new'"), "hashtag")


def test_recommendations_include_all_candidates_from_every_seed_tag(
    recommended_from_five_circles,
):
    assert Counter(tag[:2] for tag in recommended_from_five_circles) == {
        f"c{group}": 40 for group in range(5)
    }


@parametrize_snapshots("automated_sender_scores", "planted")
def test_bot_is_flagged_and_synthetic_human_senders_are_not(rows):
    assert all(0 <= row.score <= 1 for row in rows)
    top_row = max(rows, key=lambda row: row.score)
    assert top_row.sender_username == BOT_USERNAME and top_row.is_automated
    assert min(top_row.sleepless, top_row.clockwork, top_row.repetitive) > 0.5
    assert not any(row.is_automated for row in rows if sector_of(row.sender_username))


@parametrize_snapshots("human_activity_top10", "planted")
def test_activity_leaderboard_excludes_bot(rows):
    assert sorted(rows) == [(1, "12", "10", "bank_fan1", 3), (2, "12", "10", None, 2)]


@pytest.mark.parametrize("snapshot", ["sample_snapshot"])
@pytest.mark.parametrize(
    "name",
    [
        "classify_post_type",
        "hashtag_communities",
        "recommend_hashtags",
        "sender_segments",
        "suggest_hashtags",
    ],
)
def test_results_are_reproducible_on_large_input_code_paths(
    spark, rows, name, data_dir, as_if_large
):
    assert_same_rows(
        collect_rows(discover_snapshot_jobs()[name](spark, data_dir)), rows
    )
