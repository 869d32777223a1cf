"""The corpus pipeline on the smallest tables, and with odd rows and columns."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from pulseboard.llm.tables import read_table


def test_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "size", "source_size", "target", "taken"]
    rows = {r.doc_id: r for r in mixed.collect()}
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert len({r.text for r in rows.values()}) == len(rows)
    assert not any("@mail" in (r.text or "") for r in rows.values())
    assert all(0 <= r.taken <= 2 * r.size for r in rows.values())
    assert all(r.taken > 0 or r.size == 0 for r in rows.values())


def test_stages_keep_odd_rows_and_columns(spark, data_root):
    folder, clean = f"{data_root}/sf0.001", "one quiet walk by the river before a late breakfast at home "
    passage = read_table(spark, folder, "benchmark").where("text is not null").first().text
    rows = [(1, clean), (2, clean), (2, clean), (3, None), (4, ""), (None, "seven other words that no one else wrote"),
            (5, f"before {passage} after"), (6, "write to some.one@example.org today")]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    names = ["score", "predicted", "n_shingles", "component_id", "pii", "__set", "lang", "n_chars"]
    docs = docs.select("*", *[F.lit(f"my {name}").alias(name) for name in names[:-1]], F.length("text").alias("n_chars"))
    docs = docs.withColumn("source", F.when(F.col("doc_id") != 3, F.lit("web")))
    kept = {"toxicity": 8, "near_copies": 6, "decontamination": 5, "personal_data": 5}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        found = docs.collect()
        assert docs.columns == columns and len(found) == kept[name], name
        assert all(r[c] == f"my {c}" for r in found for c in names[:-1])
    texts = {r.doc_id: (r.text, r.n_chars) for r in found}
    assert texts[6] == ("write to [email] today", 22) and texts[3] == (None, None) and 5 not in texts
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert set(names) <= set(mixed.columns) and mixed.count() <= 5
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0, name
