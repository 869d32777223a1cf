"""From raw documents to a training mix: each stage reads what the one before it kept.

Toxic documents go, one document of each group of near copies stays, documents that contain a
benchmark item go, personal data is masked, and the sources are mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pulseboard.llm import decontamination, mixing, pii, similarity, toxicity
from pulseboard.llm.tables import kept, n_words, read_table


def packed(docs: DataFrame) -> DataFrame:
    """Key and text, and all other columns in one, so that no stage's own columns take their names."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *others).alias("__others"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that were ``packed``, in their order."""
    return docs.select([F.col(c) if c in ("doc_id", "text") else F.col("__others")[c].alias(c)
                        for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold, null and empty ones included."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return unpacked(toxicity.score_toxicity(packed(docs), model).where("predicted = 0"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document of the smallest id; repeated ids stay as they
    are. Documents without words are in no group and stay."""
    grouped = similarity.group_similar(packed(docs))
    return unpacked(grouped.where("n_shingles = 0 or doc_id <=> component_id"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; a null id is never found to contain one."""
    found = kept(decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark"))
                 .select("doc_id").distinct(), "pipeline")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind, and ``n_chars``, if there
    is such a column, counted anew."""
    masked = unpacked(pii.redact(pii.find_pii(packed(docs), pii.fit_numbers(docs))), docs.columns)
    length = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return masked if length is None else masked.withColumn("n_chars", length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with their size and the words taken of each: more than its size
    where a document is repeated. Documents without words stay. Columns named like these four results
    (``size``, ``source_size``, ``target``, ``taken``) are replaced."""
    sized = docs.withColumn("size", n_words(F.col("text")))
    return mixing.mix_sources(sized).where("not (taken <=> 0 and size > 0)")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
