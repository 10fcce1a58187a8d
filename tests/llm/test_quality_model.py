import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from prodlytics.llm import arrow_text as at
from prodlytics.llm import quality


def test_held_out_accuracy(spark):
    base = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    out = quality.document_quality(spark, base)
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = out.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").toPandas()
    good, bad = (rows[rows.quality == q] for q in (1, 0))
    print("good kept", good.predicted.mean(), "bad rejected", 1 - bad.predicted.mean(), len(bad))
    auc = (good.score.to_numpy()[:, None] > bad.score.to_numpy()).mean()
    assert auc > 0.97 and good.predicted.mean() > 0.97 and bad.predicted.mean() < 0.2


def test_odd_texts_get_scores(spark):
    texts = [None, "", " \n", "word", "a b " * 50000, "| ! |"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, quality int")
    rng = np.random.default_rng(0)
    data, offsets = at.text_buffer(pa.array(["good words here."] * 40 + ["| | !! |"] * 40))
    x = quality.features(data, offsets) + rng.normal(0, 0.01, (80, 25))
    model = quality.QualityModel(x[:30], x[20:])
    assert model(x[:40]).min() > model(x[40:]).max()
    out = quality.score_quality(df, model).collect()
    assert len(out) == 6 and all(0 <= r.quality_.score <= 1 for r in out)
    none = quality.fit_quality_model(df, df.limit(0), df.limit(0))
    assert quality.score_quality(df.limit(0), none).count() == 0
    assert {r.quality_.score for r in quality.score_quality(df, none).collect()} == {0.5}


def test_prior_is_found():
    rng = np.random.default_rng(1)
    good = rng.normal(2, 1, 20000)
    mixed = np.concatenate([rng.normal(2, 1, 7000), rng.normal(-2, 1, 3000)])
    assert abs(quality.class_prior(good, mixed) - 0.7) < 0.05
