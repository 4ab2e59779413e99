"""N-gram language-model scores from a trie too large for any one task.

The documents are dealt into parts. Each part asks the shards of the model for
its own distinct n-grams and, with the same message, tells how often they occur
in its training documents. A shard merges what it is told into two compact
levels of a trie, contexts and their successors, in Elias-Fano form with
quantised smoothed probabilities, and answers each part in the order of its
question. So only n-grams and answers travel, never the model.

Probabilities are interpolated with absolute discounting: the share of an
n-gram in its context, plus what the context leaves over times the probability
of the shorter n-gram. The unigram is add-0.1 over the training words and one
unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.hashed_text import chunks, mix, pack, releasing, unpack, word_hashes

#: Longest n-gram. Each further order sends every part's n-grams once more.
ORDER = 3
ADDED = 0.1
#: UTF-8 bytes of text in a part, and in the text that one shard's n-grams stand for.
PART_BYTES = 12 * 2**20
#: Bits of an n-gram's hash within its shard. The larger part tells contexts apart, as a shard holds far more of
#: them than any context has successors.
_KEY_BITS = 52
_START, _END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Steps in log10 of the coded probabilities, and the largest code, which stands for less than any count can give.
_SHARE_STEP, _LEFT_STEP, _LAST_CODE = 0.03, 0.01, 4095


class EliasFano:
    """An ascending sequence of numbers below 2 ** 63 in about 2 + log2(range / length) bits each.

    The low bits of each number stand in an array; the high bits are a bit
    vector with a one per number and a zero per step of the high part.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.low_bits = max(0, (top // max(self.n, 1)).bit_length() - 1)
        narrow = np.uint8 if self.low_bits <= 8 else np.uint16 if self.low_bits <= 16 else np.uint32 if self.low_bits <= 32 else np.uint64
        self.low = (values & np.uint64((1 << self.low_bits) - 1)).astype(narrow)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        bits = np.zeros((int(high[-1]) if self.n else 0) + self.n + 2, np.uint8)
        bits[high + np.arange(self.n)] = 1
        self.high = np.packbits(bits, bitorder="little")
        zeros = 8 - np.bitwise_count(self.high).astype(np.int64)
        self.zeros_before = np.append(0, np.cumsum(zeros)).astype(np.uint32)

    def _first_of(self, high: np.ndarray) -> np.ndarray:
        """Index of the first number whose high part is at least ``high``: the ones before zero number high - 1."""
        nth = high - 1
        byte = np.searchsorted(self.zeros_before, nth, side="right") - 1
        byte = np.clip(byte, 0, len(self.high) - 1)
        within = _NTH_ZERO[self.high[byte], np.clip(nth - self.zeros_before[byte], 0, 7)]
        return np.where(high > 0, byte * 8 + within - nth, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1 where the sequence lacks it, by successor search."""
        out = np.full(len(values), -1)
        if not self.n:
            return out
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        ask = np.flatnonzero(high <= len(self.high) * 8 - self.n - 1)
        at, end = self._first_of(high[ask]), np.minimum(self._first_of(high[ask] + 1), self.n)
        low = (values[ask] & np.uint64((1 << self.low_bits) - 1)).astype(self.low.dtype)
        # Numbers with one high part are few on average, but many where they crowd.
        last, top = end, max(self.n - 1, 0)
        for _ in range(int((end - at).max(initial=0)).bit_length()):
            middle = (at + end) >> 1
            less = (at < end) & (self.low[np.minimum(middle, top)] < low)
            at, end = np.where(less, middle + 1, at), np.where(less, end, middle)
        hit = (at < last) & (self.low[np.minimum(at, top)] == low)
        out[ask[hit]] = at[hit]
        return out


_NTH_ZERO = np.array([([i for i in range(8) if not b >> i & 1] + [8] * 8)[:8] for b in range(256)])


class ContextLevel:
    """Successors of contexts with their discounted shares, and what each context leaves over."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, word_bits: int) -> None:
        self.word_bits = np.uint64(word_bits)
        context, start = np.unique(keys >> self.word_bits, return_index=True)
        of = np.repeat(np.arange(len(context)), np.diff(np.append(start, len(keys))))
        total = np.bincount(of, counts, len(context))
        n1, n2, n3, n4 = (max(int((counts == c).sum()), 1) for c in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discount = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [0.05, 0.98, 1.9, 2.8])
        taken = discount[np.minimum(counts, 3)]
        share = (counts - taken) / total[of]
        left = np.bincount(of, taken, len(context)) / np.maximum(total, 1)
        self.contexts = EliasFano(context)
        self.successors = EliasFano((of.astype(np.uint64) << self.word_bits) | (keys & np.uint64((1 << word_bits) - 1)))
        self.share = np.clip(np.ceil(-np.log10(share) / _SHARE_STEP) + 1, 1, _LAST_CODE).astype(np.uint16)
        self.left = np.clip(np.ceil(-np.log10(np.minimum(left, 1)) / _LEFT_STEP), 0, _LAST_CODE).astype(np.uint16)

    def answer(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each n-gram's share (0: none) and of its context's remainder (0: all)."""
        context = self.contexts.find(keys >> self.word_bits)
        known = context >= 0
        relative = (np.maximum(context, 0).astype(np.uint64) << self.word_bits) | (keys & np.uint64((1 << int(self.word_bits)) - 1))
        at = np.where(known, self.successors.find(relative), -1)
        return (np.where(at >= 0, self.share[at], 0).astype(np.uint16), np.where(known, self.left[context], 0).astype(np.uint16)) if len(self.share) \
            else (np.zeros(len(keys), np.uint16), np.zeros(len(keys), np.uint16))


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with one end after each text, and the number of tokens of each text."""
    out, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for column in texts.chunks:
        for _, _, data, offsets in chunks(column):
            words, counts = word_hashes(data, offsets)
            tokens = np.full(len(words) + len(counts), _END)
            inner = np.ones(len(tokens), bool)
            inner[np.cumsum(counts + 1) - 1] = False
            tokens[inner] = words
            out.append(tokens)
            sizes.append(counts + 1)
    return np.concatenate(out), np.concatenate(sizes)


def _bits(shard_bits: int) -> tuple[int, int]:
    """Bits of an n-gram's key within its shard, and how many of them are its last word's."""
    key_bits = min(_KEY_BITS, 64 - shard_bits)
    return key_bits, key_bits * 3 // 7


def _ngrams(tokens: np.ndarray, sizes: np.ndarray, order: int, shard_bits: int) -> Iterator[np.ndarray]:
    """Of each order from 1, every token's n-gram as shard, context and word bits."""
    key_bits, word_bits = _bits(shard_bits)
    yield tokens >> np.uint64(64 - shard_bits - key_bits)
    first = np.cumsum(sizes) - sizes
    context = np.zeros(len(tokens), np.uint64)
    for k in range(2, order + 1):
        longer = mix(np.roll(context, 1) * np.uint64(k) + np.roll(tokens, 1))
        longer[first] = mix(np.array([_START + np.uint64(k)]))[0]
        context = longer
        yield ((context >> np.uint64(64 - shard_bits - key_bits + word_bits)) << np.uint64(word_bits)) | (tokens >> np.uint64(64 - word_bits))


def _squeeze(planes: bytes) -> bytes:
    return pa.compress(planes, codec="zstd", asbytes=True)


def _expand(message: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(message, size, codec="zstd"), np.uint8)


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of a batch's training texts, and in a row without word their tokens and the bytes of all texts."""
    for batch in batches:
        tokens, _ = _tokens(pa.chunked_array([batch["text"].filter(batch["teaches"])]))
        words = np.append(np.unique(tokens).view(np.int64), 0)
        last = np.arange(len(words)) == len(words) - 1
        size = sum(len(data) for _, _, data, _ in chunks(batch["text"]))
        yield pa.RecordBatch.from_arrays([pa.array(words, mask=last), pa.array(last * len(tokens)), pa.array(last * size)], names=["word", "tokens", "bytes"])


def _ask(order: int, shard_bits: int):
    key_bits, _ = _bits(shard_bits)

    def run(table: pa.Table) -> pa.Table:
        tokens, sizes = _tokens(table["text"])
        teaches = np.repeat(table["teaches"].to_numpy().astype(bool), sizes)
        rows = []
        for level, grams in enumerate(_ngrams(tokens, sizes, order, shard_bits), 1):
            distinct, of = np.unique(grams, return_inverse=True)
            told = np.bincount(of, teaches, len(distinct)).astype(np.uint32)
            shards = (distinct >> np.uint64(key_bits)).astype(np.int64)
            starts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1]))
            for a, b in zip(starts, np.append(starts[1:], len(distinct))):
                keys = distinct[a:b] & np.uint64((1 << key_bits) - 1)
                rows.append((level, int(shards[a]), len(keys), _squeeze(pack(keys)), _squeeze(told[a:b].view(np.uint8).reshape(-1, 4).T.tobytes())))
        part = table["part"][0].as_py() if len(table) else 0
        columns = list(zip(*rows))
        return pa.table({
            "level": pa.array(columns[0], pa.int32()), "shard": pa.array(columns[1], pa.int64()), "part": pa.array([part] * len(rows), pa.int64()),
            "n": pa.array(columns[2], pa.int64()), "keys": pa.array(columns[3], pa.binary()), "told": pa.array(columns[4], pa.binary()),
        })

    return releasing(run)


def _answer(shard_bits: int):
    _, word_bits = _bits(shard_bits)

    def run(table: pa.Table) -> pa.Table:
        level, sizes = table["level"][0].as_py(), table["n"].to_pylist()
        asked = [(k.as_py(), n) for k, n in zip(table["keys"], sizes)]
        keys = np.concatenate([unpack(_expand(k, 8 * n)) for k, n in asked])
        counts = np.concatenate([
            np.ascontiguousarray(_expand(c.as_py(), 4 * n).reshape(4, -1).T).view(np.uint32).ravel() for c, n in zip(table["told"], sizes)
        ])
        order = np.argsort(keys[counts > 0])
        keys, counts = keys[counts > 0][order], counts[counts > 0][order].astype(np.int64)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
        keys, counts = keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        replies = []
        trie = EliasFano(keys) if level == 1 else ContextLevel(keys, counts, word_bits)
        for k, n in asked:
            query = unpack(_expand(k, 8 * n))
            if level == 1:
                at = trie.find(query)
                count = np.where(at >= 0, counts[at], 0) if len(counts) else np.zeros(len(query), np.int64)
                replies.append(_squeeze(count.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()))
            else:
                # Byte planes, as the codes' high bytes are mostly zeros.
                replies.append(_squeeze(b"".join(x.view(np.uint8).reshape(-1, 2).T.tobytes() for x in trie.answer(query))))
        return pa.table({"level": table["level"], "shard": table["shard"], "part": table["part"], "n": table["n"], "reply": pa.array(replies, pa.binary())})

    return releasing(run)


def _score(order: int, shard_bits: int, train_tokens: int, train_words: int):
    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        tokens, sizes = _tokens(table["text"])
        text = np.repeat(np.arange(len(sizes)), sizes)
        answers: dict[int, list[tuple[int, int, bytes]]] = {}
        for r in replies.select(["level", "shard", "n", "reply"]).to_pylist():
            answers.setdefault(r["level"], []).append((r["shard"], r["n"], r["reply"]))
        for level, grams in enumerate(_ngrams(tokens, sizes, order, shard_bits), 1):
            _, of = np.unique(grams, return_inverse=True)
            parts = [_expand(reply, n * (8 if level == 1 else 4)) for _, n, reply in sorted(answers[level])]
            if level == 1:
                count = np.concatenate([np.ascontiguousarray(p.reshape(8, -1).T).view(np.int64).ravel() for p in parts])[of]
                p = (count + ADDED) / (train_tokens + ADDED * (train_words + 1))
                known, base = np.bincount(text, count > 0, len(sizes)), np.bincount(text, np.log10(p), len(sizes))
            else:
                low_share, high_share, low_left, high_left = np.concatenate([x.reshape(4, -1) for x in parts], axis=1).astype(np.uint16)
                share, left = (low_share | high_share << 8)[of], (low_left | high_left << 8)[of]
                p = _SHARES[share] + _LEFT[left] * p
        return pa.table({
            "doc_id": table["doc_id"], "teaches": table["teaches"], "n_tokens": pa.array(sizes), "n_known": pa.array(known.astype(np.int64)),
            "base_score": pa.array(base), "score": pa.array(np.bincount(text, np.log10(p), len(sizes))),
        })

    return run


_SHARES = np.append(0.0, 10.0 ** (-_SHARE_STEP * np.arange(_LAST_CODE)))
_LEFT = 10.0 ** (-_LEFT_STEP * np.arange(_LAST_CODE + 1))


def score_texts(docs: DataFrame, teaches: Column, order: int = ORDER, part_bytes: int = PART_BYTES) -> DataFrame:
    """Log10 probability of each whole text under a model of the texts with ``teaches``.

    ``docs`` has ``doc_id`` and ``text``; A-Z count as a-z, and an end follows
    each text. Returns doc_id, teaches, n_tokens, n_known (tokens that occur in
    training), train_tokens, base_score (unigrams alone) and score. A null text
    is an empty one, of one token. Repeated rows are scored each.
    """
    docs = docs.select("doc_id", "text", F.coalesce(teaches, F.lit(False)).alias("teaches"))
    # Counted first, so that questions, answers and scores form one job, which moves each text once.
    words = docs.select("text", "teaches").mapInArrow(_training_words, "word long, tokens long, bytes long")
    words = words.groupBy("word").agg(F.sum("tokens").alias("tokens"), F.sum("bytes").alias("bytes"))
    totals = words.agg(F.sum("tokens").alias("tokens"), F.count("word").alias("words"), F.sum("bytes").alias("bytes")).first()
    tokens = totals.tokens or 0
    parts = (totals.bytes or 0) // part_bytes + 1
    shard_bits = (parts - 1).bit_length()
    dealt = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)))
    asked = dealt.groupBy("part").applyInArrow(_ask(order, shard_bits), "level int, shard long, part long, n long, keys binary, told binary")
    replies = asked.groupBy("level", "shard").applyInArrow(_answer(shard_bits), "level int, shard long, part long, n long, reply binary")
    scored = dealt.groupBy("part").cogroup(replies.groupBy("part")).applyInArrow(
        _score(order, shard_bits, tokens, totals.words), "doc_id long, teaches boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document; nine of ten checksum classes of doc_id teach the model.

    Returns doc_id, held_out (the document is in the tenth class), n_tokens,
    n_known, train_tokens, base_score and score.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
    return scored.select("doc_id", (~F.col("teaches")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
