"""Language identification by error-correcting output codes.

Every language has a codeword. For each bit of the code a linear classifier over hashed character
n-grams predicts on which side a text lies; the language whose codeword loses least against all
predictions wins. A few wrong bits do not change the winner, and a narrow win marks the text as
ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from pulseboard.llm.tables import kept, read_table

FEATURES = 1024
SAMPLE_PER_LANGUAGE = 800  # training documents of each language, at most
MOST_BITS = 31
PENALTY = 1e-3
AMBIGUOUS = 0.6  # scores below it flag a text
UNKNOWN = "und"


def ngram_features(text: str) -> np.ndarray:
    """Unit vector of hashed character pairs and triples of the whole text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(31) + codes[2:] * np.uint32(0xC2B2AE3D)
    cells = np.concatenate([pairs, triples]) * np.uint32(0x27D4EB2F) >> np.uint32(22)
    counts = np.sqrt(np.bincount(cells, minlength=FEATURES))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1, far apart from each other: the best of some random codes."""
    bits = min(2 ** max(n - 1, 0) - 1, MOST_BITS)
    if bits < MOST_BITS:  # every way of splitting the languages in two
        return np.array([[1 if not row or split >> row - 1 & 1 else -1
                          for split in range(bits)] for row in range(n)]).reshape(n, bits)
    rng = np.random.default_rng(0)
    codes = [rng.choice([-1, 1], (n, bits)) for _ in range(200)]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(n)))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # a codeword for each language
    weights: np.ndarray  # FEATURES + 1 rows, a column for each bit
    trust: np.ndarray  # how far each bit's classifier was right in training, summing to 1

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; (``und``, 0) without letters or languages."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        margins = np.append(ngram_features(text), np.float32(1)) @ self.weights
        losses = np.exp(-self.codes * margins) @ self.trust
        odds = np.exp(4 * (losses.min() - losses))
        best = int(losses.argmin())
        return self.languages[best], float(odds[best] / odds.sum())


def fit_languages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "lang") -> LanguageModel:
    """Fit on ``SAMPLE_PER_LANGUAGE`` documents of each language, those of the smallest hashes.

    Rows without label or letters are left out. Only feature vectors reach the Spark driver.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    chosen = kept(docs.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
                  .select(key, label).withColumn("place", F.row_number().over(order))
                  .where(F.col("place") <= SAMPLE_PER_LANGUAGE).select(key).distinct(), "language")

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: ngram_features(t).tobytes())

    rows = (docs.join(chosen, key).where(F.col(label).isNotNull() & F.col(text).isNotNull())
            .select(key, label, features(text).alias("features")).collect())
    rows.sort(key=lambda r: (r[label], r[key]))
    languages = sorted({r[label] for r in rows})
    codes = codewords(len(languages))
    x = np.ones((len(rows), FEATURES + 1))
    for i, row in enumerate(rows):
        x[i, :-1] = np.frombuffer(row.features, np.float32)
    wanted = codes[[languages.index(r[label]) for r in rows]].reshape(len(rows), codes.shape[1])
    weights = np.linalg.solve(x.T @ x + PENALTY * max(len(rows), 1) * np.eye(FEATURES + 1),
                              x.T @ wanted)
    right = (np.sign(x @ weights) == wanted).mean(axis=0) if rows else np.ones(0)
    return LanguageModel(languages, codes, weights.astype(np.float32),
                         right / max(right.sum(), 1))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``, replacing columns so named.

    Null texts and texts without a letter are ``und`` with score 0, and not ambiguous.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return (docs.withColumn("__language", predict(F.col(text)))
            .withColumn("lang_pred", F.col("__language.lang_pred"))
            .withColumn("score", F.col("__language.score"))
            .withColumn("ambiguous", (F.col("lang_pred") != UNKNOWN) & (F.col("score") < AMBIGUOUS))
            .drop("__language"))


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from its key alone."""
    return F.crc32(F.col(key).cast("string")) % folds


def run_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = fit_languages(docs.where(~held_out))
    return (identify_language(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"))
