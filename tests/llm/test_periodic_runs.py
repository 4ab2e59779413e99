"""Periodic runs against a comparison of every word with every later one."""

import hashlib
import random

import pytest

from llm.periodic_runs import summarise_runs, with_runs, word_runs


def brute_force(words):
    out = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, period))
            if end > start and length >= max(24, 3 * period) and not smaller:
                out.append((start, length, period))
            start = max(end, start + 1)
    return sorted(out, key=lambda run: (run[0], run[2]))


def repetitive_texts():
    """Made-up word sequences in which short passages of few different words are repeated."""
    draw = random.Random(7)
    for _ in range(400):
        words = []
        for _ in range(draw.randrange(8)):
            passage = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randrange(1, 14))]
            words += (passage * draw.randrange(1, 9))[: draw.randrange(1, 90)]
        yield words


def test_runs_equal_brute_force():
    found = 0
    for words in repetitive_texts():
        runs = word_runs(words)
        assert runs == brute_force(words)
        found += len(runs)
    assert found > 100


def test_long_runs_are_found_whole():
    assert word_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    assert word_runs([b"%d" % (i % 7_000) for i in range(30_000)]) == [(0, 30_000, 7_000)]


def test_collapsed_text_keeps_one_period(spark):
    rows = [(1, "start " + "Ab ab\n" * 12 + "end", "kept"), (2, None, "x"), (3, "", None), (4, "a " * 23, "x"), (5, "é " * 24, "x")]
    found = {r.doc_id: r for r in with_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()}
    assert (found[1].collapsed, [tuple(r) for r in found[1].runs]) == ("start Ab ab end", [(1, 24, 2)])
    assert [(found[i].collapsed, len(found[i].runs)) for i in (2, 3, 4, 5)] == [("", 0), ("", 0), ("a " * 22 + "a", 0), ("é", 1)]


@pytest.mark.parametrize("texts", [["a b c " * 10 + "x " + "d e " * 15, "u v " * 12 + "u " + "w " * 30, None, "no runs here"]])
def test_summary_names_the_run_with_most_periods(spark, texts):
    found = summarise_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).sort("doc_id").collect()
    assert [tuple(r)[1:6] for r in found] == [(2, 31, 30, 2, 15_000), (2, 25, 30, 1, 30_000), (0,) + (None,) * 4, (0,) + (None,) * 4]
    assert found[0].runs_sha256 == hashlib.sha256(b"0,30,3\n31,30,2\n").hexdigest()
    assert found[0].collapsed_sha256 == hashlib.sha256(b"a b c x d e").hexdigest()
    assert found[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_documents(spark):
    assert summarise_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
