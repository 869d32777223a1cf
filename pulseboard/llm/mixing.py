"""Mixing of sources to target weights by hash thresholds.

Every document has a fixed hash. A source with a budget takes its documents of the smallest
hashes until the budget is met. Where that threshold lies follows from token sums per source and
hash bucket: a first histogram finds the bucket in which the budget runs out, a second one, over
the documents of that bucket alone, finds the place inside it. No documents are sorted or
collected, and a larger budget only ever adds documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pulseboard.llm.tables import kept, n_words, read_table

BITS = 12  # of a hash bucket; two levels give thresholds of 24 bits


def _hash_cell(key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mixing"), key), 64 - 2 * BITS)


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Token targets per source: (source, source_size) -> (source, source_size, target).

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share`` times
    all tokens. No target exceeds ``most`` times its source; what a full source cannot take is
    shared again by weight among the others. Sources fill up in the order of size over weight,
    so the common level that all others reach follows from running sums over that order.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (position % len(weights) + 1).cast("int"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (totals.withColumn("weight", weight)
              .withColumn("full_at", most * F.col("source_size") / F.col("weight"))
              .withColumn("budget", share * F.sum("source_size").over(everything))
              .withColumn("level", (F.col("budget")
                                    - F.coalesce(F.sum(most * F.col("source_size")).over(before),
                                                 F.lit(0.0)))
                          / F.sum("weight").over(onwards)))
    # It is the level at the first source that it does not fill; later ones come out lower.
    common = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(
        most * F.col("source_size"),
        F.coalesce(F.col("weight") * common, most * F.col("source_size"))).alias("target"))


def _boundary(histogram: DataFrame, cell: str) -> DataFrame:
    """Of each source, the cell in which its remaining budget ``rest`` runs out."""
    up_to = Window.partitionBy("source").orderBy(cell)
    return (histogram.withColumn("reached", F.sum("tokens").over(up_to))
            .where("reached > rest and reached - tokens <= rest")
            .withColumn("rest", F.col("rest") - (F.col("reached") - F.col("tokens")))
            .drop("reached"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, key: str = "doc_id", size: str = "size") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (of the source) and ``taken`` tokens per row.

    ``docs`` has the columns ``key``, ``source`` and ``size`` (tokens, not null); others pass
    through, save that columns named like the three results are replaced. A source takes each
    document as often as its target holds the whole source, and once more where the document's
    hash lies below the source's threshold. Rows of equal keys are taken alike. Sources miss
    their targets by half a hash cell at most, in practice half a document. A null source is a
    source of its own; empty documents take nothing; an empty table gives an empty table.
    """
    docs = docs.drop("source_size", "target", "taken")
    cells = docs.select(F.col("source"), F.col(size).alias("tokens"),
                        _hash_cell(F.col(key)).alias("cell"))
    coarse = kept(cells.groupBy("source", F.shiftright("cell", BITS).alias("bucket"))
                  .agg(F.sum("tokens").alias("tokens")), "mixing")
    totals = coarse.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    targets = kept(
        source_targets(totals, weights, share, most)
        .withColumn("copies", F.when(F.col("source_size") > 0,
                                     F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), "mixing")

    def of_source(left: DataFrame, right: DataFrame, *also: str, how: str = "inner") -> DataFrame:
        right = right.withColumnsRenamed({c: f"__{c}" for c in ("source", *also)})
        same = F.col("source").eqNullSafe(F.col("__source"))
        for c in also:
            same = same & (F.col(c) == F.col(f"__{c}"))
        return left.join(right, same, how).drop("__source", *(f"__{c}" for c in also))

    bucket = kept(_boundary(of_source(coarse, targets.select("source", "rest")), "bucket")
                  .drop("tokens"), "mixing")
    fine = (of_source(cells.withColumn("bucket", F.shiftright("cell", BITS)), bucket, "bucket")
            .groupBy("source", "rest", "cell").agg(F.sum("tokens").alias("tokens")))
    # The last cell goes to whichever side leaves the source nearer to its target.
    threshold = _boundary(fine, "cell").select(
        "source", (F.col("cell") + F.when(2 * F.col("rest") >= F.col("tokens"), 1).otherwise(0))
        .alias("__threshold"))
    plan = kept(of_source(targets, threshold, how="left")
                .select("source", "source_size", "target", F.col("copies").alias("__copies"),
                        F.coalesce("__threshold", F.lit(0)).alias("__threshold")), "mixing")
    once_more = F.when(_hash_cell(F.col(key)) < F.col("__threshold"), 1).otherwise(0)
    return (of_source(docs, plan)
            .withColumn("taken", (F.col(size) * (F.col("__copies") + once_more)).cast("long"))
            .drop("__copies", "__threshold"))


def run_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, its source's words and target, and the words
    that the mix takes of it."""
    sized = kept(read_table(spark, tables_dir, "documents")
                 .select("doc_id", "source", n_words(F.col("text")).alias("size")), "mixing")
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")
