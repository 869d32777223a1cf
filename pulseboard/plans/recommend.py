"""Posts that each user may like next, learned from who liked what.

Users who share a favourite form a taste group, and a post's score is the share of the group that
liked it, drawn towards the share of all users while the group is small. Groups keep the work linear:
no pairs of users or posts are formed, and each user reads only as far down the group's ranking as
posts they have seen can push them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.metrics import LIKE
from pulseboard.functions.time import today, ts_lit
from pulseboard.session import materialize
from pulseboard.sources.tables import load

RECOMMENDATIONS_AS_OF = "2024-06-03 10:00:00"
FAVOURITES = 100  # most liked posts that taste groups form around
PRIOR_USERS = 500  # a group's own likes weigh as much as those of all once it has so many users


def taste_groups(likers: DataFrame, most_liked: DataFrame) -> DataFrame:
    """Per user with a like: ``taste``, the place of the least common post they like among the most
    liked ones, or 0 if they like none of them."""
    return likers.join(F.broadcast(most_liked), "post_id", "left").groupBy("user_id").agg(
        F.coalesce(F.max("place"), F.lit(0)).alias("taste"))


def group_rankings(likers: DataFrame, users: DataFrame, popular: DataFrame, depth: int,
                   favourites: int = FAVOURITES, prior: int = PRIOR_USERS) -> DataFrame:
    """The first ``depth`` posts of each taste group by score: (taste, place, post_id, score).

    ``popular`` holds the ``depth`` most liked posts of all. Any other post that the group itself
    does not like scores no higher than these, so the group's own posts and ``popular`` suffice.
    """
    liked = likers.join(users, "user_id").groupBy("taste", "post_id").agg(F.count("*").alias("own"))
    totals = likers.groupBy("post_id").agg(F.count("*").alias("likers"))
    sizes = users.groupBy("taste").agg(F.count("*").alias("size"))  # one row for each group
    everyone = sizes.select(F.sum("size")).scalar()
    of_all = popular.select(F.explode(F.sequence(F.lit(0), F.lit(favourites))).alias("taste"),
                            "post_id", F.lit(0).alias("own"))
    scored = (liked.unionByName(of_all).groupBy("taste", "post_id").agg(F.sum("own").alias("own"))
              .join(totals, "post_id").join(F.broadcast(sizes), "taste")
              .withColumn("score", (F.col("own") + prior * F.col("likers") / everyone)
                          / (F.col("size") + prior)))
    place = F.row_number().over(Window.partitionBy("taste").orderBy(F.desc("score"), "post_id"))
    return scored.select("taste", place.alias("place"), "post_id", "score").where(F.col("place") <= depth)


def post_recommendations(feed: DataFrame, as_of, most: int = 10, favourites: int = FAVOURITES) -> DataFrame:
    """The ``most`` best posts of their taste group that each user has no row with yet.

    Only rows before the day of ``as_of`` are used. Every user with a like gets recommendations,
    fewer than ``most`` only if fewer liked posts are left. Equal scores go to the smaller post id.
    """
    past = feed.where((F.col("time") < ts_lit(today(as_of))) & F.col("post_id").isNotNull())
    seen = materialize(past.groupBy("user_id", "post_id").agg(
        F.max(F.col("action") == LIKE).alias("liked")))
    likers = seen.where("liked").select("user_id", "post_id")
    depth = most + (seen.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0)
    popular = (likers.groupBy("post_id").agg(F.count("*").alias("likers"))
               .orderBy(F.desc("likers"), "post_id").limit(depth))
    best = Window.orderBy(F.desc("likers"), "post_id")
    most_liked = popular.orderBy(F.desc("likers"), "post_id").limit(favourites).select(
        "post_id", F.row_number().over(best).alias("place"))
    users = materialize(taste_groups(likers, most_liked))
    rankings = materialize(group_rankings(likers, users, popular, depth, favourites))
    taken = (seen.select("user_id", "post_id").join(users, "user_id")
             .join(rankings.select("taste", "post_id", "place"), ["taste", "post_id"])
             .groupBy("user_id").agg(F.collect_list("place").alias("taken")))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("taken") + most), "taken"), 1, most)
    chosen = (users.join(taken, "user_id", "left")
              .withColumn("taken", F.coalesce("taken", F.array().cast("array<int>")))
              .select("user_id", "taste", F.posexplode(free).alias("rank", "place")))
    return chosen.join(rankings, ["taste", "place"]).select(
        "user_id", (F.col("rank") + 1).alias("rank"), "post_id", "score")


def run_post_recommendations(spark: SparkSession, tables_dir: str, as_of=RECOMMENDATIONS_AS_OF) -> DataFrame:
    return post_recommendations(load(spark, tables_dir).feed, as_of)
