"""Exact top-k choices by total votes, without aggregating every vote.

A frequent voter, such as a common word, gives a small vote to more choices as the data grows.
So only each voter's top votes are summed, and its largest remaining vote is an upper bound on
what it could still add (Fagin, Lotem and Naor, 2003). Owners whose top k is still unresolved are
retried at a greater depth, until all votes are read if necessary.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.operators.joins import lookup
from postflow.operators.ranking import top_per_key
from postflow.session import materialize, shuffle_partitions

# Initial number of votes read per voter for each requested choice, and its growth factor per pass.
INITIAL_DEPTH = 4
DEPTH_GROWTH = 6

VOTES_PER_TASK = 500_000

# Maximum number of votes from the most frequent voters (hot keys) that are joined separately.
COMMON_VOTES = 200_000


def top_choices(
    owners: DataFrame, votes: DataFrame, limit: int, overrides: DataFrame | None = None
) -> DataFrame:
    """Return the top ``limit`` rows of ``choice`` and ``rank`` for each ``owner``.

    ``owners`` has a ``voters`` array and a ``divisor``. ``votes`` has one ``vote`` per ``voter``
    and ``choice``, along with the choice's ``base`` score; both are non-negative integers. A
    choice with a vote from any of an owner's voters scores its base plus their votes, each divided
    by the divisor and rounded down. Ties are broken by ascending choice.

    ``overrides`` has extra rows of ``owner``, ``choice`` and ``base``. These choices are eligible
    even without a vote, or are excluded entirely if ``barred`` is true.
    """
    voter_window = Window.partitionBy("voter").orderBy(
        -F.col("vote") - F.col("base"), "choice"
    )
    votes = materialize(votes.withColumn("place", F.row_number().over(voter_window)))
    pending = owners = materialize(owners)
    depth = INITIAL_DEPTH * max(limit, 1)
    resolved = []
    while True:
        overrides = None if overrides is None else materialize(overrides)
        partial_scores = _aggregate_votes(
            pending, _truncate_votes(votes, depth), overrides
        )
        candidates = materialize(_select_candidates(partial_scores, limit, depth))
        resolved.append(candidates.filter("settled"))
        unresolved = candidates.filter("rank = 1 AND NOT settled").select("owner")
        if unresolved.isEmpty():
            break
        pending = materialize(lookup(pending, unresolved, ["owner"], "left_semi"))
        if overrides is not None:
            overrides = lookup(overrides, unresolved, ["owner"], "left_semi")
        depth *= DEPTH_GROWTH
    scores = _rescore_candidates(reduce(DataFrame.union, resolved), owners, votes)
    return top_per_key(
        scores, ["owner"], [F.desc("score"), "choice"], limit, "rank"
    ).drop("score")


def _truncate_votes(votes: DataFrame, depth: int) -> DataFrame:
    """Keep each voter's top ``depth`` votes, with its largest remaining vote as their ``bound``.

    The remaining votes collapse into a sentinel row: a null choice with their max vote and base.
    """
    choice = F.when(F.col("place") <= depth, F.col("choice")).alias("choice")
    truncated = votes.groupBy("voter", choice).agg(
        *(F.max(c).alias(c) for c in ("vote", "base"))
    )
    unread_vote = F.when(F.col("choice").isNull(), F.col("vote")).otherwise(0)
    return truncated.withColumn(
        "bound", F.max(unread_vote).over(Window.partitionBy("voter"))
    )


def _aggregate_votes(
    owners: DataFrame, votes: DataFrame, overrides: DataFrame | None
) -> DataFrame:
    """Compute the ``score`` and the summed voter ``bounds`` for each owner and choice.

    The partition count scales with the number of votes to keep per-task memory bounded.
    """
    voter_counts = (
        owners.select(F.explode("voters").alias("voter")).groupBy("voter").count()
    )
    votes = materialize(voter_counts.join(votes.hint("merge"), "voter"))
    total = votes.agg(F.sum("count")).first()[0] or 0
    num_rows = total + (0 if overrides is None else overrides.count())
    num_tasks = max(
        shuffle_partitions(owners.sparkSession), math.ceil(num_rows / VOTES_PER_TASK)
    )

    # Broadcast votes are joined within the owner's partition, so Spark skips their shuffle. The
    # hot keys' votes are small enough to broadcast and account for most of the joined rows.
    is_hot = F.col("count") >= total / COMMON_VOTES
    splits = (
        [votes.filter(is_hot), votes.filter(~is_hot)]
        if total > COMMON_VOTES
        else [votes]
    )
    voters = _explode_voters(owners.repartition(num_tasks, "owner"))
    joined = (
        lookup(voters, split, ["voter"]).repartition(num_tasks, "owner")
        for split in splits
    )
    scaled = reduce(DataFrame.union, joined).select(
        "owner",
        "choice",
        "base",
        _scale_by_divisor("vote"),
        _scale_by_divisor("bound"),
        F.lit(False).alias("barred"),
    )
    if overrides is not None:
        extra_rows = overrides.repartition(num_tasks, "owner")
        scaled = scaled.unionByName(
            extra_rows.withColumns({"vote": F.lit(0), "bound": F.lit(0)})
        )
    scores = scaled.groupBy("owner", "choice").agg(
        (F.max("base") + F.sum("vote")).alias("score"),
        F.sum("bound").alias("bounds"),
        F.max("barred").alias("barred"),
    )
    return scores.filter(~F.col("barred")).drop("barred")


def _select_candidates(scores: DataFrame, limit: int, depth: int) -> DataFrame:
    """Select the choices that are in the top k or could reach it with votes beyond ``depth``.

    An owner is ``settled`` if it has few candidates and the sentinel, which bounds every unseen
    choice, is below the cutoff. A choice is ``incomplete`` if unread votes can change the ranking.
    """
    by_owner = Window.partitionBy("owner")
    is_sentinel = F.col("choice").isNull()
    score = F.col("score")
    rank = F.col("rank")
    rank_window = by_owner.orderBy(is_sentinel, score.desc(), "choice")
    bound_cols = {
        "to_beat": F.max(
            F.when((rank == limit) & ~is_sentinel, score).otherwise(-1)
        ).over(by_owner),
        "outsider": F.max(F.when(is_sentinel, score)).over(by_owner),
        # The sentinel sums the bounds of all voters; a choice only those of voters already counted.
        "unread": F.max("bounds").over(by_owner) - F.col("bounds"),
    }
    cutoff, unseen_max, max_gain = map(F.col, bound_cols)
    ranked = scores.withColumn("rank", F.row_number().over(rank_window)).withColumns(
        bound_cols
    )
    is_candidate = (rank <= limit) | ((max_gain > 0) & (score + max_gain >= cutoff))
    num_choices = F.count("*").over(by_owner)
    return ranked.filter(is_candidate).select(
        "owner",
        "choice",
        "score",
        "rank",
        F.lit(depth).alias("depth"),
        ((max_gain > 0) & (num_choices > 1)).alias("incomplete"),
        (unseen_max.isNull() | ((unseen_max < cutoff) & (num_choices <= depth))).alias(
            "settled"
        ),
    )


def _rescore_candidates(
    candidates: DataFrame, owners: DataFrame, votes: DataFrame
) -> DataFrame:
    """Add the unread votes that can affect the ranking to each candidate's ``score``."""
    incomplete = candidates.filter("incomplete").select("owner", "choice", "depth")
    candidate_voters = _explode_voters(incomplete.join(owners.hint("merge"), "owner"))
    unread_votes = lookup(candidate_voters, votes, ["voter", "choice"]).filter(
        "place > depth"
    )
    return (
        candidates.select("owner", "choice", "score")
        .union(unread_votes.select("owner", "choice", _scale_by_divisor("vote")))
        .groupBy("owner", "choice")
        .agg(F.sum("score").alias("score"))
    )


def _explode_voters(owners: DataFrame) -> DataFrame:
    return owners.withColumn("voter", F.explode("voters")).drop("voters")


def _scale_by_divisor(col_name: str) -> Column:
    return F.floor(F.col(col_name) / F.col("divisor")).alias(col_name)
