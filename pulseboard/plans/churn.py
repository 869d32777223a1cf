"""Which users of last week will stay away this week: a logistic model of how they used the feed,
learned from what the users of earlier weeks did next.

The model only sees a few small whole numbers per user, so the past reduces to a table of their
combinations with the number of users and of those who stayed away. It has a few thousand rows at most
however many users there are, and the fit over it is the fit over all of them.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.time import in_range, parse_as_of, ts_lit, utc_date
from pulseboard.sources.tables import load

CHURN_AS_OF = "2024-06-03 10:00:00"
PAST_WEEKS = 3  # weeks whose users the model learns from
TRAITS = ["days_active", "days_since", "days_week_before", "activity", "came_last_day", "missed_week_before"]
MOST_ACTIVITY = 12  # classes of doubling numbers of rows; the last one has no upper end


def user_weeks(feed: DataFrame, start: dt.datetime, past_weeks: int = PAST_WEEKS) -> DataFrame:
    """Users active in the week before each of several Mondays, with their ``TRAITS``, and whether
    they ``stayed_away`` in the week that follows. The last Monday is ``start``."""
    back = dt.timedelta(weeks=past_weeks + 2)
    days = (feed.where(in_range("time", start - back, start) & F.col("user_id").isNotNull())
            .groupBy("user_id", utc_date("time").alias("date")).agg(F.count("*").alias("n")))
    ago = F.datediff(F.lit(start.date()), "date")  # 1 for the day before ``start``
    # A day counts for the Mondays after its own week and the next, and for the one it follows.
    mondays = F.filter(F.transform(F.array(*[F.lit(i) for i in (-1, 0, 1)]),
                                   lambda i: F.floor((ago - 1) / 7).cast("int") + i),
                       lambda w: (w >= 0) & (w <= past_weeks))
    spread = days.select("user_id", "n", ago.alias("ago"), F.explode(mondays).alias("weeks_ago"))
    before = F.col("ago") - 7 * F.col("weeks_ago")  # days before that Monday; 0 or less after it
    last_week, week_before = before.between(1, 7), before.between(8, 14)
    traits = spread.groupBy("user_id", "weeks_ago").agg(
        F.count_if(last_week).alias("days_active"), F.min(F.when(last_week, before)).alias("days_since"),
        F.count_if(week_before).alias("days_week_before"),
        F.sum(F.when(last_week, F.col("n"))).alias("n"), (F.count_if(before < 1) == 0).alias("stayed_away"))
    activity = F.least(F.floor(F.log2("n")).cast("int"), F.lit(MOST_ACTIVITY))
    return traits.where("days_active > 0").select(
        "user_id", "weeks_ago", "days_active", "days_since", "days_week_before",
        activity.alias("activity"), (F.col("days_since") == 1).cast("int").alias("came_last_day"),
        (F.col("days_week_before") == 0).cast("int").alias("missed_week_before"), "stayed_away")


def fit_logistic(terms: np.ndarray, users: np.ndarray, gone: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients, the constant first, by Newton's method over counted combinations."""
    x = np.column_stack([np.ones(len(users)), terms])
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-9] + [ridge] * terms.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (gone - users * p) - penalty @ weights
        weights += np.linalg.solve((x * (users * p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights


def churn_scores(feed: DataFrame, as_of, past_weeks: int = PAST_WEEKS) -> DataFrame:
    """Probability that each user of last week has no feed row in the week of ``as_of``.

    Only rows before that week are used. Without an earlier week to learn from it is 0.5 for all.
    """
    day = parse_as_of(as_of)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=day.tzinfo) - dt.timedelta(days=day.weekday())
    weeks = user_weeks(feed, start, past_weeks)
    seen = (weeks.where("weeks_ago > 0").groupBy(*TRAITS)
            .agg(F.count("*").alias("users"), F.count_if("stayed_away").alias("gone"))
            .orderBy(*TRAITS).collect())  # at most 7 x 7 x 8 x 13 combinations
    score: Column = F.lit(0.0)
    if seen:
        table = np.array(seen, dtype=float)
        constant, *weights = fit_logistic(table[:, :-2], table[:, -2], table[:, -1]).tolist()
        score = F.lit(constant)
        for weight, trait in zip(weights, TRAITS):
            score = score + weight * F.col(trait)
    return weeks.where("weeks_ago = 0").select(
        "user_id", F.lit((start - dt.timedelta(days=7)).date()).alias("week"),
        (1 / (1 + F.exp(-score))).alias("churn_probability"))


def run_churn_scores(spark: SparkSession, tables_dir: str, as_of=CHURN_AS_OF) -> DataFrame:
    return churn_scores(load(spark, tables_dir).feed, as_of)
