"""Mixing sources to target weights by iterative proportional fitting.

The corpus is a table of cells (source, language, topic) with token counts.
Each cell's weight is raked in turn to the target share of every source, every
language and every topic until all three margins hold; documents are then
sampled with a probability in proportion to their cell's weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import mul

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.session import bounded_broadcast, cut_lineage
from llm.hashed_text import chunks, word_hashes

MARGINS = ("source", "lang", "topic")
TOPICS = 8
#: Cells that are raked in memory and sent to all tasks; a larger table stays in Spark.
CELLS_HERE = 100_000
_FEATURES = 256
#: Steps from 0 to 1 in a stored word profile.
_STEPS = 32_767
#: Bounds that keep the raking finite where a value has no tokens or a target can't be met.
_LEAST_SUM, _LARGEST_FACTOR = 1e-300, 1e100


def _word_profile(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of each run of texts: unit vectors of hashed word counts, numbers of words."""
    for _, _, data, offsets in chunks(column):
        words, counts = word_hashes(data, offsets)
        slot = np.repeat(np.arange(len(counts)), counts) * _FEATURES + (words % np.uint64(_FEATURES)).astype(np.int64)
        table = np.sqrt(np.bincount(slot, minlength=len(counts) * _FEATURES).reshape(-1, _FEATURES)).astype(np.float32)
        yield table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9), counts


def _profiles(docs: DataFrame) -> DataFrame:
    """(key, profile) of each distinct text; profiles are word profiles in whole steps of 1 / ``_STEPS``."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for points, _ in _word_profile(batch["text"]) for row in np.rint(points * _STEPS).astype(np.int16)]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(rows, pa.binary())], names=["key", "profile"])

    keyed = docs.where("text is not null").select(F.xxhash64("text").alias("key"), "text")
    return keyed.mapInArrow(profile, "key long, profile binary").dropDuplicates(["key"])


def _sums_by_topic(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Sum of the profiles nearest to each centre.

    Profiles and centres are whole numbers here, so neither the likeness nor
    the sums depend on how the rows are dealt out.
    """
    steps = np.rint(centres * _STEPS).astype(float)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape, np.int64)
        for batch in batches:
            points = np.frombuffer(b"".join(batch["profile"].to_pylist()), np.int16).reshape(-1, _FEATURES)
            nearest = np.argmax(points.astype(float) @ steps.T, axis=1)
            for t in range(len(centres)):
                sums[t] += points[nearest == t].sum(0, dtype=np.int64)
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(sums.ravel()[slots])], names=["slot", "total"])

    sums = np.zeros(centres.size)
    for slot, total in profiles.select("profile").mapInArrow(add, "slot int, total long").groupBy("slot").agg(F.sum("total")).collect():
        sums[slot] = total
    return sums.reshape(centres.shape)


def fit_topics(docs: DataFrame, topics: int = TOPICS, sweeps: int = 20) -> np.ndarray:
    """Topic centres: spherical k-means on the word profiles of all distinct texts.

    It starts from the texts with the smallest hashes, so the centres are the
    same in every run. Fewer distinct texts than topics repeat centres.
    """
    profiles = cut_lineage(_profiles(docs))
    first = [np.frombuffer(r.profile, np.int16) for r in profiles.orderBy("key").limit(topics).collect()]
    if not first:
        return np.zeros((topics, _FEATURES), np.float32)
    sums = np.stack(first)[np.linspace(0, len(first) - 1, topics).astype(int)].astype(float)
    centres = np.zeros((topics, _FEATURES), np.float32)
    for _ in range(sweeps + 1):
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        moved = np.where(length > 0, sums / np.maximum(length, 1), centres).astype(np.float32)
        if np.array_equal(moved, centres):
            break
        centres = moved
        sums = _sums_by_topic(profiles, centres)
    return centres


def with_topics(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``topic`` (number of the nearest centre) and ``n_tokens`` (words) to each document."""
    docs = docs.drop("topic", "n_tokens")
    schema = T.StructType([*docs.schema.fields, T.StructField("topic", T.IntegerType()), T.StructField("n_tokens", T.LongType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.argmax(p @ centres.T, axis=1), n) for p, n in _word_profile(batch["text"])]
            topic, tokens = (np.concatenate(x) if found else np.zeros(0) for x in (zip(*found) if found else ([], [])))
            columns = [*batch.columns, pa.array(topic, pa.int32()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "topic", "n_tokens"])

    return docs.mapInArrow(label, schema)


def rake(
    tokens: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], most: float = np.inf, tolerance: float = 1e-6, max_sweeps: int = 1000
) -> np.ndarray:
    """Weights of at most ``most`` that bring the token margins of cells to the target shares.

    ``codes`` has, for each margin, every cell's value as a number, and
    ``targets`` the share of each of these values. A weight is the product of
    one factor per margin. Ends when a sweep changes no weight by more than the
    share ``tolerance``. Margins that contradict each other, or that need more
    tokens than there are, come as near as the last sweep brings them.
    """
    weights, total = np.ones(len(tokens)), tokens.sum()
    factors = [np.ones(len(target)) for target in targets]
    for _ in range(max_sweeps):
        before = weights
        for m, (code, target) in enumerate(zip(codes, targets)):
            now = np.bincount(code, tokens * weights, len(target))
            factors[m] = np.minimum(factors[m] * (target * total / np.maximum(now, _LEAST_SUM)), _LARGEST_FACTOR)
            weights = np.minimum(np.prod([f[c] for f, c in zip(factors, codes)], axis=0), most)
        if np.all(np.abs(weights - before) <= tolerance * before):
            break
    return weights


def _rake_here(cells: DataFrame, targets: dict[str, dict], power: float, most: float) -> DataFrame:
    """``rake`` for a table of few cells."""
    table = cells.toPandas()
    codes, shares = [], []
    for margin in MARGINS:
        code, values = pd.factorize(table[margin], use_na_sentinel=False)
        share = np.bincount(code, table["tokens"], len(values)) ** power
        given = targets.get(margin)
        if given is not None:
            share = np.array([given.get(None if pd.isna(v) else v, 0.0) for v in values], float)
        codes.append(code)
        shares.append(share / max(share.sum(), _LEAST_SUM))
    table["weight"] = rake(table["tokens"].to_numpy(float), codes, shares, most)
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in table.drop(columns="tokens").itertuples(index=False)]
    return cells.sparkSession.createDataFrame(rows, "source string, lang string, topic int, weight double")


def _rake_in_tables(
    cells: DataFrame, targets: dict[str, dict], power: float, most: float, tolerance: float = 1e-6, max_sweeps: int = 1000
) -> DataFrame:
    """``rake`` for any number of cells: the factors of each margin are a table, updated by grouped sums."""
    total = float(cells.agg(F.sum("tokens")).first()[0])
    factors: dict[str, DataFrame] = {}
    for margin in MARGINS:
        sums = cells.groupBy(F.col(margin).alias(f"of_{margin}")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
        given = targets.get(margin)
        if given is not None:
            rows = [(value, float(share)) for value, share in given.items()]
            table = cells.sparkSession.createDataFrame(rows, f"value {cells.schema[margin].dataType.simpleString()}, given double")
            sums = sums.join(table, F.col(f"of_{margin}").eqNullSafe(F.col("value")), "left").withColumn("share", F.coalesce("given", F.lit(0.0)))
        whole = max(sums.agg(F.sum("share")).first()[0], _LEAST_SUM)
        goal = (F.col("share") / whole * total).alias(f"goal_{margin}")
        factors[margin] = cut_lineage(sums.select(f"of_{margin}", goal, F.lit(1.0).alias(f"factor_{margin}"), F.lit(1.0).alias(f"last_{margin}")))

    def weighed() -> DataFrame:
        out = cells
        for margin, table in factors.items():
            out = out.join(table, F.col(margin).eqNullSafe(F.col(f"of_{margin}")))
        product = {kind: reduce(mul, (F.col(f"{kind}_{m}") for m in MARGINS)) for kind in ("factor", "last")}
        return out.withColumns({"weight": F.least(product["factor"], F.lit(most)), "before": F.least(product["last"], F.lit(most))})

    for _ in range(max_sweeps):
        for m in MARGINS:
            now = weighed().groupBy(f"of_{m}").agg(
                F.sum(F.col("tokens") * F.col("weight")).alias("now"), F.first(f"goal_{m}").alias(f"goal_{m}"), F.first(f"factor_{m}").alias(f"last_{m}")
            )
            factor = F.least(F.col(f"last_{m}") * (F.col(f"goal_{m}") / F.greatest("now", F.lit(_LEAST_SUM))), F.lit(_LARGEST_FACTOR))
            factors[m] = cut_lineage(now.select(f"of_{m}", f"goal_{m}", factor.alias(f"factor_{m}"), f"last_{m}"))
        if not weighed().agg(F.max(F.abs(F.col("weight") - F.col("before")) > tolerance * F.col("before"))).first()[0]:
            break
    return cut_lineage(weighed().select(*MARGINS, "weight"))


def mixture_weights(cells: DataFrame, targets: dict[str, dict], power: float, keep: float, cells_here: int = CELLS_HERE) -> DataFrame:
    """Raked weight and sampling probability of each cell with tokens.

    Up to ``cells_here`` cells are raked in memory, more in Spark tables.
    """
    cells = cells.where("tokens > 0")
    few = cells.limit(cells_here + 1).count() <= cells_here
    weights = (_rake_here if few else _rake_in_tables)(cells, targets, power, 1 / keep)
    return weights.withColumn("probability", F.col("weight") * keep)


def mix_documents(
    docs: DataFrame, centres: np.ndarray | None = None, power: float = 0.7, keep: float = 0.7,
    targets: dict[str, dict] | None = None, seed: int = 17,
) -> DataFrame:
    """Sampling decision of every document for a corpus of the target mixture.

    Adds ``topic``, ``n_tokens``, ``weight`` (the raked weight of its source,
    language and topic), ``probability`` (``keep`` times the weight, so that the
    expected sample has that share of all tokens, in the target margins) and
    ``sampled``. No document is taken twice: a cell that falls short of its
    target is taken whole. Targets map each value of a margin to its share; those not given are the present
    token shares raised to ``power``, which lifts small sources and languages.

    The draw is a hash of doc_id and text: reruns choose the same documents,
    and rows equal in both share their fate. Null margins form a value of their
    own. Documents without words have no tokens to weigh and are not sampled.
    """
    added = ["topic", "n_tokens", "weight", "probability", "sampled"]
    docs = docs.drop(*added)
    centres = fit_topics(docs) if centres is None else centres
    labelled = with_topics(docs.select("text", "lang", "source"), centres)
    cells = cut_lineage(labelled.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")))
    weights = mixture_weights(cells, targets or {}, power, keep).withColumnsRenamed({m: f"of_{m}" for m in MARGINS})
    weights = bounded_broadcast(weights, CELLS_HERE)

    rows = with_topics(docs, centres).select(F.struct(*docs.columns).alias("document"), "source", "lang", "topic", "n_tokens")
    same = [F.col(m).eqNullSafe(F.col(f"of_{m}")) for m in MARGINS]
    draw = F.shiftrightunsigned(F.xxhash64("document.doc_id", "document.text", F.lit(seed)), 11) / F.lit(2.0**53)
    probability = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0)
    return rows.join(weights, same[0] & same[1] & same[2], "left").select(
        "document.*", "topic", "n_tokens", "weight", probability.alias("probability"), (draw < probability).alias("sampled")
    )


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mixture weight, sampling probability and decision of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    return mix_documents(docs).drop("text")
