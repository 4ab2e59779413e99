"""Language identification with interpolated Kneser-Ney character models.

One model per language holds, for each order up to five, the hashes of its
character runs and of their contexts in sorted arrays. A text belongs to the
language whose model gives it the lowest cross-entropy per character; a text
that even this model finds stranger than its own language's texts is marked as
not accepted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.hashed_text import mix, string_runs

ORDER = 5
#: Texts per language, about, that the models are fitted on.
SAMPLE_TEXTS = 800
#: Share of each language's own texts that its limit rejects.
REJECTED = 0.002
UNKNOWN = "und"
_CACHE_BITS = 20


def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0, the word boundary."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def letter_runs(texts: list[str | None], letters: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the runs of 1 to ORDER characters that end at each character.

    Characters are lower-cased letters and one boundary for all that stands
    between two words. Returns an array per order, and each character's text.
    """
    parts, owner = [], []
    pad = np.zeros(ORDER - 1, np.uint32)
    for i, text in enumerate(texts):
        codes = letters[np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)]
        codes = np.append(codes, np.uint32(0))
        codes = codes[(codes > 0) | (np.append(np.uint32(0), codes[:-1]) > 0)]
        parts += [pad, codes]
        owner.append(len(codes))
    codes = np.concatenate(parts).astype(np.uint64) + np.uint64(1) if parts else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), owner)
    at = np.arange(len(owner)) + (owner + 1) * (ORDER - 1)
    runs, value, step = [], np.zeros(len(at), np.uint64), np.uint64(0x100000001B3)
    scale = np.uint64(1)
    for back in range(ORDER):
        value = value + codes[at - back] * scale
        scale = np.uint64(int(scale) * int(step) % 2**64)
        runs.append(mix(value + np.uint64(back)))
    return runs, owner


@dataclass
class CharacterModel:
    """Per order: sorted run hashes with discounted shares, sorted context hashes with the share left to shorter runs."""

    runs: list[np.ndarray]
    shares: list[np.ndarray]
    contexts: list[np.ndarray]
    left: list[np.ndarray]

    def log_probability(self, runs: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
        p = np.full(len(runs[0]), 1e-4)
        for k in range(ORDER):
            at = np.minimum(np.searchsorted(self.contexts[k], contexts[k]), len(self.contexts[k]) - 1)
            known = self.contexts[k][at] == contexts[k]
            p = np.where(known, p * self.left[k][at], p)
            at = np.minimum(np.searchsorted(self.runs[k], runs[k]), len(self.runs[k]) - 1)
            p += np.where(self.runs[k][at] == runs[k], self.shares[k][at], 0.0)
        return np.log2(p)


def _contexts(runs: list[np.ndarray], owner: np.ndarray) -> list[np.ndarray]:
    """Of each order, the hash of the characters before the last one."""
    first = np.ones(len(owner), bool)
    first[1:] = owner[1:] != owner[:-1]
    # The boundary run stands before a text's first character.
    start = [mix(np.array([sum(0x100000001B3**j for j in range(k)) % 2**64], np.uint64) + np.uint64(k - 1))[0] for k in range(1, ORDER)]
    out = [np.zeros(len(owner), np.uint64)]
    for k in range(ORDER - 1):
        before = np.roll(runs[k], 1)
        before[first] = start[k]
        out.append(before)
    return out


def fit_model(texts: list[str], letters: np.ndarray) -> CharacterModel:
    """Interpolated Kneser-Ney model of the texts' characters.

    The longest runs count occurrences; shorter ones count the different
    characters seen before them. The discount of an order is n1 / (n1 + 2 n2).
    """
    runs, owner = letter_runs(texts, letters)
    contexts = _contexts(runs, owner)
    model = CharacterModel([], [], [], [])
    for k in range(ORDER):
        if k == ORDER - 1:
            run, first, count = np.unique(runs[k], return_index=True, return_counts=True)
        else:
            _, one = np.unique(runs[k + 1], return_index=True)
            run, first, count = np.unique(runs[k][one], return_index=True, return_counts=True)
            first = one[first]
        n1, n2 = (count == 1).sum(), (count == 2).sum()
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        context, group = np.unique(contexts[k][first], return_inverse=True)
        total = np.bincount(group, count)
        model.runs.append(run)
        model.shares.append((count - discount) / total[group])
        model.contexts.append(context)
        model.left.append(discount * np.bincount(group) / total)
    return model


@dataclass
class LanguageModels:
    """Models by language, the highest accepted cross-entropy of each, and the sharpness of the score."""

    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray
    sharpness: float = 1.0

    def scorer(self) -> Callable[[list[str | None]], tuple[np.ndarray, np.ndarray]]:
        """A function from texts to bits per character in each language and numbers of letters.

        It keeps the values of runs met before in a table of fixed size, as
        most characters of a corpus stand at the end of few different runs.
        """
        letters = _letters()
        keys = np.zeros(1 << _CACHE_BITS, np.uint64)
        values = np.zeros((1 << _CACHE_BITS, len(self.models)), np.float32)
        shift = np.uint64(64 - _CACHE_BITS)

        def score(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
            runs, owner = letter_runs(texts, letters)
            key = runs[-1]
            slot = (key >> shift).astype(np.int64)
            bits = values[slot]
            new = np.flatnonzero(keys[slot] != key)
            if len(new):
                _, one, back = np.unique(key[new], return_index=True, return_inverse=True)
                at = new[one]
                contexts = _contexts(runs, owner)
                part, before = [r[at] for r in runs], [c[at] for c in contexts]
                found = np.stack([-m.log_probability(part, before) for m in self.models], axis=1)
                bits[new] = found[back]
                keys[slot[at]], values[slot[at]] = key[at], found
            n = np.bincount(owner, minlength=len(texts))
            total = np.stack([np.bincount(owner, bits[:, i], len(texts)) for i in range(len(self.models))], axis=1)
            return total / np.maximum(n, 1)[:, None], n
        return score


def _likeliest(bits: np.ndarray, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
    best = bits.argmin(1)
    return best, 1 / np.exp2(-sharpness * (bits - bits.min(1, keepdims=True))).sum(1)


def fit_languages(docs: DataFrame, learn_from: Column, sample_texts: int = SAMPLE_TEXTS) -> LanguageModels:
    """Fit models on a sample of about ``sample_texts`` texts per ``lang``.

    Only rows with ``learn_from``, a text and a language count. A fifth of each
    language's sample sets the limit of acceptance and the score's sharpness,
    the rest the model. Without any such row there are no models.
    """
    rows = docs.where(learn_from & F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    draw = F.shiftrightunsigned(F.xxhash64("text", F.lit(5)), 11) / F.lit(2.0**53)
    by_language: dict[str, list[str]] = {lang: [] for lang in sorted(sizes)}
    wanted = F.lit(False)
    for lang, n in sizes.items():
        wanted = wanted | ((F.col("lang") == lang) & (draw < sample_texts / n))
    for r in rows.where(wanted).select("lang", "text").sort("lang", "text").toLocalIterator():
        by_language[r.lang].append(r.text)
    letters = _letters()
    own = {lang: [t for t in texts if any(map(str.isalpha, t))] for lang, texts in by_language.items()}
    own = {lang: texts for lang, texts in own.items() if texts}
    kept = {lang: texts[::5] for lang, texts in own.items()}
    fitted = [fit_model([t for i, t in enumerate(x) if i % 5] or x, letters) for x in own.values()]
    models = LanguageModels(list(own), fitted, np.full(len(own), np.inf))
    if not own:
        return models
    score = models.scorer()
    tested = [score(texts)[0] for texts in kept.values()]
    models.limits = np.array([np.quantile(t[:, i], 1 - REJECTED) * 1.1 for i, t in enumerate(tested)])

    def loss(sharpness: float) -> float:
        each = [np.log2(np.exp2(-sharpness * (t - t[:, [i]])).sum(1)) for i, t in enumerate(tested)]
        return float(np.concatenate(each).mean())

    models.sharpness = min((2.0**i for i in range(8)), key=loss)
    return models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Language of each whole text: ``lang_pred``, ``score``, ``accepted``, ``bits_per_char``.

    The columns replace columns of these names; all others are kept. A null
    text, or one without a letter, has language ``und`` and score 0. ``score``
    is the share of the chosen language among all, ``accepted`` tells whether
    the text is as likely as its language's own texts are.
    """
    docs = docs.drop("lang_pred", "score", "accepted", "bits_per_char")
    names = np.array([*models.languages, UNKNOWN])

    schema = T.StructType([*docs.schema.fields, *(T.StructField(*f) for f in (
        ("lang_pred", T.StringType()), ("score", T.DoubleType()), ("accepted", T.BooleanType()), ("bits_per_char", T.DoubleType())
    ))])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = models.scorer()
        for batch in batches:
            lang, share, accepted, bits_per_char = [], [], [], []
            for texts in string_runs(batch["text"]):
                bits, n = score(texts) if models.languages else (np.zeros((len(texts), 1)), np.zeros(len(texts), int))
                best, chosen = _likeliest(bits, models.sharpness)
                lowest = bits.min(1)
                lang.append(names[np.where(n > 0, best, -1)])
                share.append(np.where(n > 0, chosen, 0.0))
                accepted.append((n > 0) & (lowest <= models.limits[best] if models.languages else False))
                bits_per_char.append(lowest)
            columns = [pa.array(np.concatenate(x) if x else [], t) for x, t in (
                (lang, pa.string()), (share, pa.float64()), (accepted, pa.bool_()), (bits_per_char, pa.float64())
            )]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; three of four checksum classes of doc_id teach the models.

    Returns doc_id, held_out (the document is in the fourth class), lang_pred,
    score, accepted and bits_per_char.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    models = fit_languages(docs, ~held_out)
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), models).drop("text")
