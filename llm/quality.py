"""Document quality by attention over passages.

A document is a bag of passages with one label. Every passage is encoded by
what follows what in its characters and by how often it repeats its words; a
gated attention gives each passage a weight, and the weighted mean of the codes
is scored. A document that is bad in one part only can so be told by that part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.hashed_text import chunks, mix, word_hashes

#: Labelled texts, about, that the model is fitted on.
SAMPLE_TEXTS = 4_000
GOOD_FROM = 0.5
PASSAGE_BYTES = 512
_CODE, _GATE = 24, 12
_STEPS, _BATCH = 1_200, 64

_KINDS = 17
_REPEATS = 4


def _byte_kinds() -> np.ndarray:
    """Kind of each byte: small letter, capital, digit, white space, and marks by their look."""
    kinds = np.full(256, 1, np.uint8)
    kinds[:128] = 16
    for kind, some in enumerate(["", "", "0123456789", " \t", "\n\r\v\f", ".", ",;:", "!", "?", "'\"`", "-_", "()[]{}", "<>/\\|", "#", "*&%", "$@+=~^"]):
        for char in some:
            kinds[ord(char)] = kind
    kinds[65:91], kinds[97:123] = 0, 1
    return kinds


_KIND = _byte_kinds()


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of some texts, and the number of passages of each text.

    A text is cut into passages of equal length, ``PASSAGE_BYTES`` or somewhat
    less; an empty text has one empty passage. Features are the square roots of
    the shares of each pair of neighbouring byte kinds, the shares of words that
    equal the one 1 to ``_REPEATS`` before, and the share of words not seen
    before in the passage.
    """
    size = np.diff(offsets)
    passages = np.maximum(-(-size // PASSAGE_BYTES), 1)
    first = np.cumsum(passages) - passages
    total = int(passages.sum())
    text = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(data)) - offsets[text]
    passage = first[text] + place * passages[text] // np.maximum(size[text], 1)
    kind = _KIND[data].astype(np.int64)
    pairs = passage[1:] * _KINDS**2 + kind[:-1] * _KINDS + kind[1:]
    pairs = np.bincount(pairs[text[1:] == text[:-1]], minlength=total * _KINDS**2).reshape(total, _KINDS**2)
    pairs = np.sqrt(pairs / np.maximum(pairs.sum(1, keepdims=True), 1))

    words, counts = word_hashes(data, offsets)
    owner = np.repeat(np.arange(len(size)), counts)
    # The n-th of a text's words lies about as far into its passages.
    nth = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    passage = first[owner] + nth * passages[owner] // np.maximum(counts[owner], 1)
    n_words = np.maximum(np.bincount(passage, minlength=total), 1)
    repeats = [np.bincount(passage[k:][(words[k:] == words[:-k]) & (owner[k:] == owner[:-k])], minlength=total) for k in range(1, _REPEATS + 1)]
    distinct = np.unique(mix(words ^ mix(passage.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    repeats.append(np.bincount(passage[distinct], minlength=total))
    return np.hstack([pairs, np.stack(repeats, 1) / n_words[:, None]]).astype(np.float32), passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the encoder, of the gated attention and of the score."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, n_features: int, bias: float) -> QualityModel:
        draw = np.random.default_rng(11)
        shapes = {"encode": (n_features, _CODE), "look": (_CODE, _GATE), "gate": (_CODE, _GATE), "attend": (_GATE,), "score": (_CODE,)}
        weights = {name: draw.normal(0, (2 / shape[0]) ** 0.5, shape) for name, shape in shapes.items()}
        return cls(weights | {"shift": np.zeros(_CODE), "bias": np.array([bias])})

    def run(self, features: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        """Attention of every passage and logit of every document, with the steps in between."""
        w = self.weights
        first = np.cumsum(passages) - passages
        code = np.maximum(features @ w["encode"] + w["shift"], 0)
        look, gate = np.tanh(code @ w["look"]), _sigmoid(code @ w["gate"])
        drawn = (look * gate) @ w["attend"]
        drawn = np.exp(drawn - np.repeat(np.maximum.reduceat(drawn, first), passages))
        attention = drawn / np.repeat(np.add.reduceat(drawn, first), passages)
        pooled = np.add.reduceat(attention[:, None] * code, first)
        return {"code": code, "look": look, "gate": gate, "attention": attention, "pooled": pooled, "logit": pooled @ w["score"] + w["bias"][0]}

    def gradients(self, features: np.ndarray, passages: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss."""
        w, at = self.weights, self.run(features, passages)
        first = np.cumsum(passages) - passages
        error = (_sigmoid(at["logit"]) - target) / len(target)
        to_pooled = np.repeat(error[:, None] * w["score"], passages, axis=0)
        to_attention = (to_pooled * at["code"]).sum(1)
        mean = np.add.reduceat(to_attention * at["attention"], first)
        to_drawn = (at["attention"] * (to_attention - np.repeat(mean, passages)))[:, None]
        to_look = to_drawn * w["attend"] * at["gate"] * (1 - at["look"] ** 2)
        to_gate = to_drawn * w["attend"] * at["look"] * at["gate"] * (1 - at["gate"])
        to_code = at["attention"][:, None] * to_pooled + to_look @ w["look"].T + to_gate @ w["gate"].T
        to_code *= at["code"] > 0
        return {
            "encode": features.T @ to_code, "shift": to_code.sum(0), "look": at["code"].T @ to_look, "gate": at["code"].T @ to_gate,
            "attend": (at["look"] * at["gate"] * to_drawn).sum(0), "score": error @ at["pooled"], "bias": error.sum(keepdims=True),
        }

    def probability(self, features: np.ndarray, passages: np.ndarray) -> np.ndarray:
        return _sigmoid(self.run(features, passages)["logit"])


def learn_quality(features: np.ndarray, passages: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit the model to encoded documents and their labels, by Adam steps over shuffled batches."""
    share = (good.sum() + 1) / (len(good) + 2)
    model = QualityModel.start(features.shape[1], float(np.log(share / (1 - share))))
    if not len(good) or good.all() or not good.any():
        model.weights["score"][:] = 0
        return model
    first = np.cumsum(passages) - passages
    draw = np.random.default_rng(5)
    mean, spread = ({name: np.zeros_like(w) for name, w in model.weights.items()} for _ in range(2))
    queue = np.zeros(0, np.int64)
    for step in range(1, _STEPS + 1):
        if len(queue) < _BATCH:
            queue = np.concatenate([queue, draw.permutation(len(good))])
        batch, queue = queue[:_BATCH], queue[_BATCH:]
        size = passages[batch]
        rows = np.repeat(first[batch] - np.cumsum(size) + size, size) + np.arange(size.sum())
        rate = 0.01 * min(1.0, 2 * (1 - step / (_STEPS + 1)))
        for name, slope in model.gradients(features[rows], size, good[batch]).items():
            slope = slope + 1e-4 * model.weights[name] * (name != "bias")
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            spread[name] = 0.99 * spread[name] + 0.01 * slope**2
            model.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Learn from a sample of about ``sample_texts`` of the labelled rows with ``learn_from``.

    ``labels`` has doc_id and ``quality`` (1 or 0; nulls teach nothing).
    """
    marks = labels.where(learn_from & F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(7)), 11) / F.lit(2.0**53)
    marks = marks.where(draw < sample_texts / max(marks.count(), 1))
    rows = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").sort(F.xxhash64("doc_id"), "text", "quality")
    encoded, sizes, good = [encode_passages(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0]], [], []
    for row in rows.toLocalIterator():
        text = np.frombuffer((row.text or "").encode(), np.uint8)
        features, passages = encode_passages(text, np.array([0, len(text)]))
        encoded.append(features)
        sizes.append(passages[0])
        good.append(row.quality == 1)
    return learn_quality(np.concatenate(encoded), np.array(sizes, np.int64), np.array(good, bool))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) for each whole text.

    They replace columns of these names. A null text counts as empty, and an
    empty one as a single passage without characters.
    """
    docs = docs.drop("score", "predicted")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = [model.probability(*encode_passages(data, offsets)) for _, _, data, offsets in chunks(batch["text"])]
            p = np.concatenate([np.zeros(0), *p])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), pa.array((p >= GOOD_FROM).astype(np.int32))], names=schema.names)

    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; two of three checksum classes of doc_id teach the model.

    Returns doc_id, held_out (the document is in the third class), score and predicted.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
