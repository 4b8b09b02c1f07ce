"""The whole preparation of a corpus."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] >= sizes[4] > 0.5 * sizes[0]


def test_one_of_repeated_rows_stays(spark):
    one, other, third = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    rows = [(1, one), (1, one), (2, one + " x"), (3, other), (3, other), (3, third), (4, ""), (4, ""), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    wanted = [(1, one), (3, other), (3, third), (4, ""), (None, one), (None, one)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, wanted))


def test_run_packs_what_is_left(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    assert 0 < pieces.select("doc_id").distinct().count() < 200


def test_columns_named_like_a_stage_result(spark, odd):
    """Columns that bear the names of what the stages compute keep their values, and empty tables pass."""
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name in ("score", "kept", "n_words", "lang_pred"):
        docs = docs.withColumn(name, F.lit("own"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd)
        assert left.columns == docs.columns, name
        assert left.where("score = 'own' and kept = 'own' and n_words = 'own' and lang_pred = 'own'").count() == left.count() > 0, name
        assert stage(spark, docs.limit(0), odd).count() == 0, name
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), odd).count() == 0
