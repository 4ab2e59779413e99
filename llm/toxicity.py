"""Toxicity scores of texts whose offensive words may be disguised.

Look-alike characters, separators between letters and repeated letters are
treated as noise that a channel added to a clean word. A Viterbi search over
the letters that each character may stand for, under a character language
model, restores the likeliest word; the text is then scored by its restored
words and their beginnings.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.hashed_text import string_runs

#: Labelled texts, about, that the lexicon is learned from.
SAMPLE_TEXTS = 8_000
TOXIC_FROM = 0.3
#: Letters that a look-alike character may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "(": "c", "£": "l",
}
#: Cost, in nats, of a look-alike, a dropped repeat and a dropped other character.
_SWAP, _REPEAT, _DROP = 1.0, 2.0, 0.5
_PREFIXES = range(4, 9)
_STRONGEST = 3
_PRIOR_TEXTS = 10
_LEAST_WEIGHT = 1.5
_CACHED_WORDS = 400_000

#: Single letters set apart by white space or marks: the letters of one word.
_SPACED = re.compile(r"(?<![^\W_])(?:[^\W_][\W_]{1,3}){3,}[^\W_](?![^\W_])")
_MARKS = "".join(chr(i) for i in range(33, 127) if not chr(i).isalnum()) + "€£«»“”„‘’…–—¡¿"
_DISGUISED = re.compile(r"[^\W\d_].*[\d\W_].*[^\W\d_]|^[\d\W]+[^\W\d_]{2}|[^\W\d_]{2}\d+$|([^\W\d_])\1\1")
_TRIPLE = re.compile(r"(.)\1\1")
_DOUBLE = re.compile(r"(.)\1+")


class LetterModel:
    """Trigram model of the letters of words, with add-one smoothing towards shorter contexts."""

    def __init__(self, words: Counter) -> None:
        self.counts: defaultdict[str, int] = defaultdict(int)
        for word, n in words.items():
            padded = f"^^{word}$"
            for i in range(2, len(padded)):
                for back in range(3):
                    self.counts[padded[i - back : i + 1]] += n
                    self.counts[padded[i - back : i] + "\0"] += n
        self.counts = dict(self.counts)

    def cost(self, before: str, letter: str) -> float:
        p = 1e-3
        for context in ("", before[1:], before):
            p = (self.counts.get(context + letter, 0) + 4 * p) / (self.counts.get(context + "\0", 0) + 4)
        return -math.log(p)


def restore(observed: str, model: LetterModel) -> str:
    """The likeliest clean word behind ``observed``, which is in lower case."""
    paths = {"^^": (0.0, "")}
    previous = ""
    for char in observed:
        if char.isalpha():
            choices = [(char, 0.0), ("", _REPEAT)] if char == previous else [(char, 0.0)]
        else:
            choices = [*((letter, _SWAP) for letter in LOOK_ALIKES.get(char, "")), ("", _REPEAT if char in LOOK_ALIKES else _DROP)]
        following: dict[str, tuple[float, str]] = {}
        for state, (cost, word) in paths.items():
            for letter, noise in choices:
                to = state[1:] + letter if letter else state
                total = cost + noise + (model.cost(state, letter) if letter else 0.0)
                if to not in following or (total, word + letter) < following[to]:
                    following[to] = total, word + letter
        paths, previous = following, char
    return min((cost + model.cost(state, "$"), word) for state, (cost, word) in paths.items())[1]


def _features(word: str) -> list[str]:
    """The word with doubled letters as one, and its beginnings."""
    word = _DOUBLE.sub(r"\1", word)
    return [f"{word}$", *(word[:n] for n in _PREFIXES if n <= len(word))]


def _raw_words(text: str) -> Iterable[str]:
    text = text.lower()
    words = set(text.split())
    words.update(m[0] for m in _SPACED.finditer(text))
    return words


def clean_words(raw: str, model: LetterModel | None) -> list[str]:
    """The words that a run of characters may stand for: as it is, and restored."""
    bare = raw.strip(_MARKS)
    if bare.isalpha() and not _TRIPLE.search(bare):
        plain = [bare] if len(bare) > 2 else []
    else:
        plain = [w for w in re.split(r"[\W\d_]+", bare) if len(w) > 2]
        if model is not None and _DISGUISED.search(bare):
            plain.append(restore(bare, model))
    lead = raw[: len(raw) - len(raw.lstrip(_MARKS))]
    if model is not None and bare and any(c in LOOK_ALIKES for c in lead):
        plain.append(restore(lead + bare, model))
    return plain


@dataclass
class ToxicityModel:
    """Weight per feature, the letters' model, and the calibration of the score."""

    letters: LetterModel
    weights: dict[str, float]
    bias: float = -3.0
    slope: float = 1.0

    def scorer(self) -> Callable[[str | None], float]:
        """A function from a text to its evidence: the squared weights of its strongest distinct words."""
        known: dict[str, tuple[float, str]] = {}
        weight = self.weights.get
        initials = {f[0] for f in self.weights}
        heads = {f[: _PREFIXES[0]] for f in self.weights}

        def strength(raw: str) -> tuple[float, str]:
            most = 0.0, ""
            for word in clean_words(raw, self.letters):
                if word[:1] in initials and (own := _features(word))[0][: _PREFIXES[0]] in heads:
                    most = max(most, (max(weight(f, 0.0) for f in own), own[0]))
            return most

        def evidence(text: str | None) -> float:
            strongest: dict[str, float] = {}
            for raw in _raw_words(text or ""):
                found = known.get(raw)
                if found is None:
                    if len(known) >= _CACHED_WORDS:
                        known.clear()
                    found = known[raw] = strength(raw)
                if found[0] > 0:
                    strongest[found[1]] = found[0]
            return sum(w * w for w in sorted(strongest.values())[-_STRONGEST:])
        return evidence

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + self.slope * evidence, -30, 30)))


def _weights(clean: Counter, toxic: Counter) -> dict[str, float]:
    """How far each feature raises the log odds that a word stands in a toxic text.

    The counters have the number of texts of each label that hold a word. Every
    feature counts _PRIOR_TEXTS more texts in which it tells nothing, so one met
    in few texts weighs little.
    """
    share = toxic.total() / max(clean.total() + toxic.total(), 1)
    if not 0 < share < 1:
        return {}
    seen: defaultdict[str, int] = defaultdict(int)
    for word, n in toxic.items():
        for f in _features(word):
            seen[f] += n
    against = dict.fromkeys(seen, 0)
    for word, n in clean.items():
        for f in _features(word):
            if f in against:
                against[f] += n
    prior = math.log(share / (1 - share))
    odds = {f: math.log((k + _PRIOR_TEXTS * share) / (against[f] + _PRIOR_TEXTS * (1 - share))) - prior for f, k in seen.items()}
    return {f: w for f, w in odds.items() if w > _LEAST_WEIGHT}


def learn_toxicity(texts: Iterable[tuple[str | None, int]]) -> ToxicityModel:
    """Learn the lexicon from labelled texts; a third of them calibrates the score.

    Without texts of both labels every text scores low.
    """
    seen, held, labels = (Counter(), Counter()), [], []
    for i, (text, label) in enumerate(texts):
        if i % 3:
            seen[int(label == 1)].update(_raw_words(text or ""))
        else:
            held.append(text)
            labels.append(label == 1)
    words = Counter(), Counter()
    for raw, plain in zip(seen, words):
        for run, n in raw.items():
            for word in clean_words(run, None):
                plain[word] += n
    model = ToxicityModel(LetterModel(words[0] + words[1]), _weights(*words))
    target = np.array(labels, bool)
    if not target.any() or target.all():
        return model
    x = np.array([*map(model.scorer(), held)])
    scale = x.std() or 1.0
    design = np.stack([np.ones(len(x)), x / scale], axis=1)
    fitted = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ fitted, -30, 30)))
        # The small ridge keeps the fit finite where the labels separate.
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        fitted += np.clip(np.linalg.solve(hessian, design.T @ (target - p) - 0.05 * fitted), -3, 3)
    model.bias, model.slope = float(fitted[0]), max(float(fitted[1] / scale), 0.0)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn from a sample of about ``sample_texts`` of the labelled rows with ``learn_from``.

    ``labels`` has doc_id and ``toxic`` (1 or 0; nulls teach nothing).
    """
    marks = labels.where(learn_from & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(3)), 11) / F.lit(2.0**53)
    marks = marks.where(draw < sample_texts / max(marks.count(), 1))
    rows = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").sort(F.xxhash64("doc_id"), "text", "toxic")
    return learn_toxicity((r.text, r.toxic) for r in rows.toLocalIterator())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on) for each whole text.

    They replace columns of these names. Null and empty texts get the score of
    a text without offensive words.
    """
    docs = docs.drop("score", "predicted")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = model.scorer()
        for batch in batches:
            found = np.array([evidence(t) for texts in string_runs(batch["text"]) for t in texts], float)
            p = model.probability(found)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p), pa.array((p >= TOXIC_FROM).astype(np.int32))], names=schema.names)

    return docs.mapInArrow(score, schema)


def _is_held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 4 == 2


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, whose text isn't predicted as toxic."""
    model = fit_toxicity(docs, labels, ~_is_held_out(F.col("doc_id")))
    row = docs.select(F.struct("*").alias("document"), "text")
    return score_toxicity(row, model).where("predicted = 0").select("document.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; three of four checksum classes of doc_id teach the model.

    Returns doc_id, held_out (the document is in the fourth class), score and predicted.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(docs, labels, ~_is_held_out(F.col("doc_id")))
    return score_toxicity(docs.select("doc_id", _is_held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
