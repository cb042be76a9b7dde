"""Recommend posts similar to those that a user liked.

Posts are clustered into topics by the users who like them. A post's score for a user is its recent
popularity times a power of the user's affinity for its topic. All users therefore share the same
ranking within a topic, so each user's exact top-k posts can be taken from the top of the per-topic
rankings, without a user-post cross join or a self-join of each user's likes. The popularity decay
and the affinity weight are tuned on an earlier day.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from appgauge.functions.actions import is_like
from appgauge.functions.hashing import seeded_hash
from appgauge.functions.numeric import ratio, total
from appgauge.operators.joins import join_group_summary, hot_keys, join_lookup
from appgauge.operators.ordering import with_row_number, top_rows
from appgauge.sources.schemas import DOUBLE
from appgauge.workspace import materialize, materialize_as_table

DECAYS = (1.0, 2.0, 3.0, 5.0, 8.0)
# At the lowest weight, topic affinity only breaks ties between posts of similar popularity.
TOPIC_WEIGHTS = (0.001, 0.1, 0.3, 1.0)

# Each embedding axis doubles the topic count. Use log10(post count) axes, within these bounds.
_MIN_AXES, _MAX_AXES = 3, 6
_WALKS = 2

# Affinities are smoothed with this many pseudo-likes that follow the global topic distribution.
_NEUTRAL_LIKES = 10

# Size of the head of each topic's ranking. Every user needs the heads, so they are broadcast.
_HEAD_PLACES = 1_000

# Broadcast narrow lookup tables up to this many rows, so that the likes stay partitioned by user.
_BROADCAST_ROWS = 1_000_000


class RecommenderSettings(NamedTuple):
    """Exponents for a like's weight, ``age in days ** -decay``, and ``affinity ** topic_weight``."""

    decay: float = 3.0
    topic_weight: float = 1.0


def deduplicate_likes(feed: DataFrame) -> DataFrame:
    """Return one row per user and liked post, keeping the earliest ``event_date``."""
    return (
        feed.filter(is_like() & F.col("post_id").isNotNull())
        .groupBy("user_id", "post_id")
        .agg(F.min("event_date").alias("event_date"))
    )


def fit_settings(
    likes: DataFrame, day: date, places: int = 10
) -> tuple[RecommenderSettings, DataFrame]:
    """Backtest on ``day`` and return the best settings and the hits for each ``topic_weight``.

    The chosen decay is the one whose top posts received the most likes that day. Weight 0, which
    ranks by recent popularity alone, is reported as a baseline. Likes after ``day`` are ignored.
    """
    likes = likes.filter(F.col("event_date") <= day)
    history = likes.filter(F.col("event_date") < day)
    is_held_out = F.col("event_date") == day
    posts = (
        likes.groupBy("post_id", "event_date")
        .count()
        .withColumn("decay", F.explode(F.lit(list(DECAYS))))
        .groupBy("decay", "post_id")
        .agg(
            F.sum(
                F.when(
                    ~is_held_out, F.col("count") * _recency_weight(day, F.col("decay"))
                )
            ).alias("before"),
            total("count", is_held_out).alias("new"),
        )
        .dropna()
    )
    top_posts = top_rows(posts, places, [F.desc("before"), "post_id"], ["decay"])
    likes_by_decay = top_posts.groupBy("decay").agg(F.sum("new").alias("new"))
    best = likes_by_decay.orderBy(F.desc("new"), "decay").first()
    decay = best.decay if best else RecommenderSettings().decay

    recommendations = _rank_unliked_posts(
        history, day, places, decay, (0.0, *TOPIC_WEIGHTS), likes.filter(is_held_out)
    )
    tuning = materialize(hit_rate(recommendations, likes, day, ["topic_weight"]))
    best = (
        tuning.filter("topic_weight > 0")
        .orderBy(F.desc("hits"), "topic_weight")
        .first()
    )
    settings = (
        RecommenderSettings(decay, best.topic_weight)
        if best
        else RecommenderSettings(decay)
    )
    return settings, tuning.select(
        F.lit(day).alias("day"), F.lit(decay).alias("decay"), "*"
    )


def recommend_similar_posts(
    likes: DataFrame,
    as_of: date,
    places: int = 10,
    settings: RecommenderSettings = RecommenderSettings(),
) -> DataFrame:
    """Return the top posts not yet liked for every user with a like before ``as_of``."""
    history = likes.filter(F.col("event_date") < as_of)
    recommendations = _rank_unliked_posts(
        history, as_of, places, settings.decay, [settings.topic_weight]
    )
    return recommendations.drop("topic_weight")


def recommend_popular_posts(
    likes: DataFrame, as_of: date, places: int = 10, decay: float = 0.0
) -> DataFrame:
    """Return a baseline of the most popular posts each user has not liked, with optional decay."""
    return recommend_similar_posts(
        likes, as_of, places, RecommenderSettings(decay, topic_weight=0.0)
    )


def hit_rate(
    recommendations: DataFrame, likes: DataFrame, as_of: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the hit rate against held-out likes on or after ``as_of``.

    ``users`` counts users with both recommendations and held-out likes; ``hits`` counts those who
    liked at least one recommended post.
    """
    held_out = likes.filter(F.col("event_date") >= as_of).select("user_id", "post_id")
    return (
        recommendations.join(
            held_out.select("user_id").distinct(), "user_id", "left_semi"
        )
        .join(
            held_out.withColumn("hit", F.col("user_id")), ["user_id", "post_id"], "left"
        )
        .groupBy(*by)
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("hit").alias("hits"),
        )
        .withColumn("hit_rate", ratio("hits", "users"))
    )


def _recency_weight(as_of: date, decay: Column | float) -> Column:
    """Return a like's time-decayed weight, as a decimal so that sums do not depend on row order."""
    return F.pow(F.datediff(F.lit(as_of), "event_date"), -decay).cast("decimal(18,15)")


def _join_sized_lookup(
    likes: DataFrame, lookup: DataFrame, key: str, rows: int
) -> DataFrame:
    """Join a lookup table with ``rows`` rows, one per ``key``, broadcasting it if small enough."""
    if rows <= _BROADCAST_ROWS:
        return likes.join(F.broadcast(lookup), key)
    return join_lookup(likes, lookup, key)


def _cluster_posts_into_topics(
    likes: DataFrame, axis_count: int, post_count: int
) -> DataFrame:
    """Cluster posts by power iteration (Lin and Cohen, 2010) on the graph of likes.

    Post embeddings start at random and are repeatedly set to the mean of their likers' posts, so
    posts with a shared audience converge. Each topic is one orthant around the overall mean.
    """
    hot_users = hot_keys(likes, "user_id")
    edges = likes.select("user_id", "post_id")
    axes = [f"axis_{n}" for n in range(axis_count)]

    def average_embeddings(df: DataFrame, *key: str) -> DataFrame:
        # Integer coordinates keep the means independent of row order.
        return df.groupBy(*key).agg(
            *(F.expr(f"sum({a}) div count(*)").alias(a) for a in axes)
        )

    def propagate_embeddings(embedded_likes: DataFrame) -> DataFrame:
        users = average_embeddings(embedded_likes, "user_id")
        return average_embeddings(
            join_lookup(edges, users, "user_id", hot=hot_users), "post_id"
        )

    initial_embedding = {
        axis: F.shiftright(seeded_hash(n, "post_id"), 40) for n, axis in enumerate(axes)
    }
    posts = propagate_embeddings(edges.withColumns(initial_embedding))
    for _ in range(_WALKS - 1):
        posts = propagate_embeddings(
            _join_sized_lookup(edges, posts, "post_id", post_count)
        )
    posts = materialize(posts)

    centroid = average_embeddings(posts).first()
    bits = (
        (F.col(axis) > centroid[axis]).cast("int") * 2**n for n, axis in enumerate(axes)
    )
    return posts.select("post_id", sum(bits).alias("topic"))


def _rank_unliked_posts(
    likes: DataFrame,
    as_of: date,
    places: int,
    decay: float,
    topic_weights: Sequence[float],
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``places`` unliked posts per ``topic_weight`` for ``users`` (default: all).

    For a user with ``n`` likes in a topic, its best unliked posts are within its top
    ``places + n``, so only very active users have candidates beyond the heads of the rankings.
    """
    popularity = F.sum(_recency_weight(as_of, decay)).cast("double").alias("popularity")
    posts = likes.groupBy("post_id").agg(popularity)
    topic_count = 1
    if any(topic_weights):
        post_count = posts.count()
        axis_count = min(max(int(math.log10(post_count + 1)), _MIN_AXES), _MAX_AXES)
        posts = _cluster_posts_into_topics(likes, axis_count, post_count).join(
            posts, "post_id"
        )
        topic_count = 2**axis_count
    else:
        posts = posts.withColumn("topic", F.lit(0))

    entry = (F.col("position") * topic_count + F.col("topic")).alias("entry")
    ranked = materialize_as_table(
        with_row_number(posts, [F.desc("popularity"), "post_id"], ["topic"]).select(
            "*", entry
        )
    )
    preferences = _compute_user_preferences(likes, ranked, topic_count)
    if users is not None:
        preferences = preferences.join(users, "user_id", "left_semi")
    boosts = F.transform("leanings", lambda affinity: F.pow(affinity, "topic_weight"))
    weighted = preferences.withColumn(
        "topic_weight", F.explode(F.lit(list(topic_weights)))
    )
    weighted = weighted.withColumn("boosts", boosts)

    in_head = F.col("position") <= _HEAD_PLACES
    is_heavy_user = F.col("likes") + places > _HEAD_PLACES
    candidates = _merge_topic_heads(
        weighted, ranked.filter(in_head), topic_count, places
    )
    heavy_users = preferences.filter(is_heavy_user).select("user_id")
    if heavy_user_count := heavy_users.count():
        tail_candidates = _score_tail_candidates(
            weighted.filter(is_heavy_user), ranked.filter(~in_head), topic_count, places
        )
        liked = _join_sized_lookup(likes, heavy_users, "user_id", heavy_user_count)
        candidates = candidates.unionByName(
            tail_candidates.join(liked, ["user_id", "post_id"], "left_anti")
        )
    top_posts = top_rows(
        candidates, places, [F.desc("score"), "post_id"], ["user_id", "topic_weight"]
    )
    return top_posts.select("topic_weight", "user_id", "place", "post_id", "score")


def _merge_topic_heads(
    users: DataFrame, heads: DataFrame, topic_count: int, places: int
) -> DataFrame:
    """Return each user's top ``places`` unliked posts from the heads of the topic rankings.

    A k-way merge repeatedly takes the highest-scoring next post across topics, so neither the
    generated nor the shuffled row count grows with the number of topics.
    """
    head_posts = (
        heads.select("entry", "post_id", "popularity").toArrow().sort_by("post_id")
    )
    entries = head_posts["entry"].to_numpy()
    post_ids = head_posts["post_id"].combine_chunks()
    size = (_HEAD_PLACES + 2) * topic_count
    popularity = np.full(size, -np.inf)
    id_order = np.zeros(size, np.int64)
    popularity[entries], id_order[entries] = head_posts["popularity"], np.arange(
        len(head_posts)
    )
    keys = users.select("user_id", "topic_weight")
    schema = StructType(
        [*keys.schema, heads.schema["post_id"], StructField("score", DOUBLE)]
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boosts = batch["boosts"].flatten().to_numpy().reshape(-1, topic_count)
            parent_rows = batch["liked"].value_parent_indices().to_numpy()
            liked_keys = parent_rows * size + batch["liked"].flatten().to_numpy()
            liked_keys = np.append(np.sort(liked_keys), len(batch) * size)
            cursors = np.tile(topic_count + np.arange(topic_count), (len(batch), 1))
            rows = np.arange(len(batch))
            remaining = np.full(len(batch), places)
            selected = []
            while len(rows):
                scores = popularity[cursors[rows]] * boosts[rows]
                score = scores.max(axis=1)
                topic = np.where(
                    scores == score[:, None], id_order[cursors[rows]], size
                ).argmin(1)
                entry = cursors[rows, topic]
                exists = score > -np.inf
                key = rows * size + entry
                is_eligible = exists & (
                    liked_keys[np.searchsorted(liked_keys, key)] != key
                )
                selected.append(
                    (
                        rows[is_eligible],
                        id_order[entry[is_eligible]],
                        score[is_eligible],
                    )
                )
                cursors[rows, topic] += topic_count
                remaining[rows] -= is_eligible
                rows = rows[exists & (remaining[rows] > 0)]
            rows, post_indices, score = map(np.concatenate, zip(*selected))
            user_keys = batch.select(["user_id", "topic_weight"]).take(rows)
            result = pa.record_batch(
                [*user_keys.columns, post_ids.take(post_indices), score], schema.names
            )
            yield result.take(rows.argsort(kind="stable"))

    return users.select(*keys.columns, "boosts", "liked").mapInArrow(merge, schema)


def _score_tail_candidates(
    users: DataFrame, tails: DataFrame, topic_count: int, places: int
) -> DataFrame:
    """Score candidates beyond the ranking heads, repartitioned in chunks to spread the load."""
    start = F.col("start")
    depth = F.col("depth")
    topic = F.col("topic")
    chunk_starts = F.sequence(F.lit(_HEAD_PLACES + 1), depth, F.lit(_HEAD_PLACES))
    positions = F.sequence(start, F.least(depth, start + (_HEAD_PLACES - 1)))
    score = (F.col("popularity") * F.col("boost")).alias("score")
    return (
        users.select("*", F.posexplode("own_likes").alias("topic", "own"))
        .withColumns({"depth": F.col("own") + places, "boost": F.col("boosts")[topic]})
        .filter(depth > _HEAD_PLACES)
        .withColumn("start", F.explode(chunk_starts))
        .repartition("user_id", "topic", "start")
        .withColumn("position", F.explode(positions))
        .withColumn("entry", F.col("position") * topic_count + topic)
        .join(tails.select("entry", "post_id", "popularity"), "entry")
        .select("user_id", "topic_weight", "post_id", score)
    )


def _compute_user_preferences(
    likes: DataFrame, posts: DataFrame, topic_count: int
) -> DataFrame:
    """Return each user's ``liked`` entries in the ranking heads and two arrays indexed by topic.

    ``own_likes`` holds the user's like counts. ``leanings`` holds their affinities: the smoothed
    ratio of a topic's share of the user's likes to its share of all likes.
    """
    topic_cols = [f"topic_{topic}" for topic in range(topic_count)]
    head_entry = F.when(F.col("position") <= _HEAD_PLACES, F.col("entry")).alias(
        "entry"
    )
    users = materialize_as_table(
        _join_sized_lookup(
            likes,
            posts.select("post_id", "topic", head_entry),
            "post_id",
            posts.count(),
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("likes"),
            F.collect_list("entry").alias("liked"),
            *(
                F.count_if(F.col("topic") == topic).alias(name)
                for topic, name in enumerate(topic_cols)
            ),
        )
    )
    shares = F.array(*(ratio(total(name), total("likes")) for name in topic_cols))

    def compute_affinity(topic_likes: Column, global_share: Column) -> Column:
        scaled_likes = F.when(global_share > 0, topic_likes / global_share).otherwise(0)
        return (scaled_likes + _NEUTRAL_LIKES) / (F.col("likes") + _NEUTRAL_LIKES)

    return (
        join_group_summary(users, users.agg(shares.alias("shares")))
        .withColumn("own_likes", F.array(*topic_cols))
        .withColumn("leanings", F.zip_with("own_likes", "shares", compute_affinity))
        .drop("shares", *topic_cols)
    )
