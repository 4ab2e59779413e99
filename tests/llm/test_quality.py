"""The quality model on made-up texts whose bad part is one passage among good ones."""

import random

import numpy as np
from pyspark.sql import functions as F

from llm.quality import QualityModel, encode_passages, fit_quality, score_quality


def encode(texts):
    data = [t.encode() for t in texts]
    return encode_passages(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))


def test_slopes_equal_differences():
    draw = np.random.default_rng(2)
    features, passages, target = draw.random((7, 5)), np.array([1, 4, 2]), np.array([True, False, True])
    model = QualityModel.start(5, 0.3)

    def loss():
        p = model.probability(features, passages)
        return -np.log(np.where(target, p, 1 - p)).mean()

    slopes = model.gradients(features, passages, target)
    for name, weight in model.weights.items():
        for at in np.ndindex(weight.shape):
            was = weight[at]
            weight[at] = was + 1e-6
            high = loss()
            weight[at] = was - 1e-6
            low = loss()
            weight[at] = was
            assert abs((high - low) / 2e-6 - slopes[name][at]) < 1e-6, (name, at)


def test_attention_weights_sum_to_one():
    features, passages = encode(["a b c " * 400, "", "x"])
    attention = QualityModel.start(features.shape[1], 0.0).run(features, passages)["attention"]
    assert passages.tolist() == [5, 1, 1]
    assert np.allclose(np.add.reduceat(attention, [0, 5, 6]), 1)


def test_texts_are_encoded_alike_alone_and_together():
    texts = ["One two, three.", "", "é" * 900, "SHOUT!! " * 200, "x"]
    together, passages = encode(texts)
    assert np.allclose(together, np.concatenate([encode([t])[0] for t in texts]), atol=1e-6)


def made_up_texts():
    """Made-up prose; every third text has one passage of shouted or repeated words."""
    draw = random.Random(4)
    for i in range(900):
        words = ["".join(draw.choices("aeinorst", k=draw.randrange(2, 9))) for _ in range(draw.randrange(150, 500))]
        if i % 3 == 0:
            at = draw.randrange(len(words) - 60)
            words[at : at + 60] = [w.upper() + "!!" for w in words[at : at + 60]] if i % 2 else [words[at]] * 60
        yield i, " ".join(words), int(i % 3 != 0)


def test_unseen_texts_are_told_apart(spark):
    rows = list(made_up_texts())
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    model = fit_quality(docs, docs.select("doc_id", F.col("truth").alias("quality")), F.col("doc_id") % 4 != 1)
    found = score_quality(docs.where("doc_id % 4 = 1"), model).collect()
    assert sum(r.predicted == r.truth for r in found) >= 0.95 * len(found)


def test_odd_rows_and_columns(spark, docs):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality(docs, none, F.lit(True))
    scored = score_quality(docs.withColumn("score", F.lit("mine")), model)
    assert scored.columns == [*docs.columns, "score", "predicted"]
    assert {r.score for r in scored.collect()} == {0.5}
    one_sided = fit_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")), F.lit(True))
    assert all(r.predicted == 1 for r in score_quality(docs, one_sided).collect())
    assert score_quality(docs.limit(0), model).collect() == []
