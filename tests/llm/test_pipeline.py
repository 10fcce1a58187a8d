import os
from pathlib import Path

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_only_drops_rows(spark):
    base = str(Path(os.environ["TEST_DATA_DIR"]) / "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, base), "stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= n, name
        n = docs.count()
    out = corpus_pipeline.encode_text(spark, docs, base)
    assert out.count() == n and out.where("not decodes").count() == 0


def test_no_documents(spark):
    base = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, base).count() == 0


def test_near_copies_from_four_fifths_on_go(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    changed = lambda *at: " ".join("new" if i in at else w for i, w in enumerate(words))
    # A new word changes five shingles: 1 and 2 share 90 of 110, 2 and 3 share 85 of 115.
    docs = spark.createDataFrame([(1, changed()), (2, changed(20, 60)), (3, changed(20, 60, 80, 40, 90))],
                                 "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]
