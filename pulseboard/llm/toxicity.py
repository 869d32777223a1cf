"""Toxicity scores: boosted trees over a few dense features, calibrated by isotonic regression.

The lexicon is learnt: words and word beginnings that occur in toxic texts far more often than in
others. Features are the density and variety of lexicon words, how many stand near a second-person
word, and the rates of capitals, exclamation and obfuscated words.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from pulseboard.llm.language import fold
from pulseboard.llm.tables import kept, read_table, sampled

SAMPLE_PER_LABEL = 3000  # training documents of each label, at most
MIN_DOCUMENTS = 3  # toxic documents, besides the one looked at, that a lexicon term occurs in
MIN_ODDS = 8.0
PREFIX = 4
NEAR = 5  # words
TREES, DEPTH = 15, 3
THRESHOLD = 0.7

WORD = re.compile(r"[^\W\d_]+")
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")
LOUD = re.compile(r"[!?]")
CAPITALS = re.compile(r"[A-Z]")
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te ti toi ton ta tes vous votre vos tú usted ustedes "
    "du dich dir dein deine ihr euch sie".split())


def terms(text: str | None) -> list[str]:
    """Distinct words of a text, and beginnings of longer words, marked by a star."""
    found = set(WORD.findall((text or "").lower()))
    return sorted(found | {f"{w[:PREFIX]}*" for w in found if len(w) > PREFIX})


@dataclass
class Lexicon:
    counts: dict[str, tuple[int, int]]  # toxic and other training documents with the term
    toxic: int
    other: int

    def terms(self, label: int | None = None) -> frozenset[str]:
        """Terms that mark toxic texts. For a training document, given by its label, they are
        judged as if it had not been counted."""
        own_toxic, own_other = label == 1, label == 0
        return frozenset(t for t, (a, b) in self.counts.items() if a - own_toxic >= MIN_DOCUMENTS
                         and (a - own_toxic) * (self.other + 1) >=
                         MIN_ODDS * (b - own_other + 0.5) * (self.toxic + 1))


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    text = text or ""
    words = WORD.findall(text.lower())
    hits = [i for i, w in enumerate(words) if w in lexicon or f"{w[:PREFIX]}*" in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    n, chars = max(len(words), 1), max(len(text), 1)
    return [len(hits) / n, float(len({words[i] for i in hits})), near / n, math.log(n),
            len(CAPITALS.findall(text)) / chars, len(LOUD.findall(text)) / chars,
            len(OBFUSCATED.findall(text)) / n]


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    share: float  # of toxic documents in training
    trees: GBTClassificationModel | None  # none if training had a single label
    calibration: IsotonicRegressionModel | None


def _raw(rows: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return (trees.transform(rows).withColumn("__raw", vector_to_array("__probability")[1])
            .drop("__rawPrediction", "__probability", "__class"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Fit on ``SAMPLE_PER_LABEL`` documents of either label, those of the smallest hashes.

    ``labels`` has ``key`` and ``label`` (0 or 1; rows of other values and of null keys are left
    out, and a key of both labels counts as toxic). A quarter of the sample calibrates the trees.
    """
    labelled = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
                .groupBy(key).agg(F.max(label).cast("int").alias("__label")))
    of_label = [sampled(labelled.where(F.col("__label") == y), key, SAMPLE_PER_LABEL) for y in (0, 1)]
    chosen = kept(of_label[0].union(of_label[1]), "toxicity")  # written, so Spark knows how small it is
    sample = kept(docs.select(key, text).join(chosen, key), "toxicity")
    sizes = {r["__label"]: r["count"] for r in sample.groupBy("__label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)

    @F.pandas_udf("array<string>")
    def terms_of(texts: pd.Series) -> pd.Series:
        return texts.map(terms)

    counted = (sample.select("__label", F.explode(terms_of(F.col(text))).alias("term"))
               .groupBy("term").agg(F.sum("__label").alias("toxic"),
                                    F.sum(1 - F.col("__label")).alias("other"))
               .where((F.col("toxic") >= MIN_DOCUMENTS)
                      & (F.col("toxic") * (other + 1) >= MIN_ODDS / 2 * F.col("other") * (toxic + 1)))
               .collect())
    lexicon = Lexicon({r.term: (r.toxic, r.other) for r in counted}, toxic, other)
    share = toxic / max(toxic + other, 1)
    if not toxic or not other:
        return ToxicityModel(lexicon, share, None, None)

    by_label = {y: lexicon.terms(y) for y in (0, 1)}

    @F.pandas_udf("array<double>")
    def training_features(texts: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([features(t, by_label[y]) for t, y in zip(texts, ys)])

    rows = kept(sample.select(
        F.xxhash64(F.lit("part"), key).alias("__part"), "__label",
        training_features(F.col(text), F.col("__label")).alias("__f")).coalesce(2), "toxicity"
        ).withColumn("__features", array_to_vector("__f"))
    learner = GBTClassifier(featuresCol="__features", labelCol="__label", predictionCol="__class",
                            maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1)
    learner.setRawPredictionCol("__rawPrediction").setProbabilityCol("__probability")
    trees = learner.fit(rows.where("pmod(__part, 4) > 0"))
    calibration = IsotonicRegression(featuresCol="__raw", labelCol="__label",
                                     predictionCol="__score").fit(
        _raw(rows.where("pmod(__part, 4) = 0"), trees))
    return ToxicityModel(lexicon, share, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7 on).

    Null and empty texts are scored as texts without words. If training saw one label only, every
    score is the share of toxic documents in it. Columns named like the results are replaced.
    """
    if model.trees is None:
        scored = docs.withColumn("score", F.lit(model.share))
    else:
        lexicon = model.lexicon.terms()

        @F.pandas_udf("array<double>")
        def features_of(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: features(t, lexicon))

        rows = docs.withColumn("__features", array_to_vector(features_of(F.col(text))))
        scored = (model.calibration.transform(_raw(rows, model.trees))
                  .withColumn("score", F.least(F.greatest("__score", F.lit(0.0)), F.lit(1.0)))
                  .drop("__features", "__raw", "__score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    return (score_toxicity(docs, fit_toxicity(docs, labels))
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))
