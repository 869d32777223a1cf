"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pulseboard.llm.tables import in_few, kept


def components(links: DataFrame) -> DataFrame:
    """(``a``, ``b``) pairs of longs -> (``key``, ``component``): the smallest key reachable.

    Every round links the neighbours of each key to the smallest of them, first the larger ones,
    then the others, until only stars are left. That takes about log(n) rounds for n links.
    """
    links = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"), "components")

    def stars(pairs: DataFrame, larger: bool) -> DataFrame:
        sides = pairs if not larger else pairs.union(pairs.select("b", "a"))
        least = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = sides.join(least, "a")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b")))
        return moved.where("a <> b")

    pairs = links
    while not only_stars(pairs):
        pairs = kept(in_few(stars(stars(pairs, larger=True), larger=False).distinct(), links), "components")
    pairs = pairs.distinct()
    return pairs.select(F.col("a").alias("key"), F.col("b").alias("component")).union(
        pairs.select(F.col("b").alias("key"), F.col("b").alias("component")).distinct())


def only_stars(pairs: DataFrame) -> bool:
    """Whether each key of ``pairs`` (``a``, ``b``) is either linked to one other or what others are linked to."""
    ends = pairs.select("a", "b").union(pairs.select("b", F.lit(None).cast("long")))
    to = ends.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"), F.max(F.isnull("b")).alias("is_centre"))
    wrong = (F.col("least") < F.col("most")) | (F.col("is_centre") & F.col("least").isNotNull())
    return not to.agg(F.max(F.coalesce(wrong, F.lit(False)))).first()[0]
