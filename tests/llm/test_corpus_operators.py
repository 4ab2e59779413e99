"""Operators on documents against brute force, on small tables with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import decontamination, fingerprint, language, language_model, mixing, sharding, similarity, toxicity
from llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    random.Random(1).shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def near_copies():
    """Made-up texts: a group whose copies differ more and more, so that links come near the limit."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(120)]
    out = []
    for i in range(60):
        own = list(base)
        for _ in range(i // 6):
            own[draw.randrange(len(own))] = f"new{draw.randrange(10_000)}"
        out.append((100 + i, " ".join(own)))
    return out


def test_similar_groups_equal_brute_force(spark, texts):
    rows = texts + near_copies()
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    found = similarity.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), find(i)) for i, s in sets.items()}


def test_one_document_of_each_group_keeps_columns(docs):
    kept = similarity.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, 7, 8, 10, 11, 12, 13}


def test_each_group_keeps_one_row_whatever_its_ids(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(None, one), (None, one), (None, two), (7, two), (3, three), (3, four), (3, four), (None, None), (None, ""), (4, "")]
    kept = similarity.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, one), (7, two), (3, three), (3, four), (None, None), (None, ""), (4, "")])


def test_base_score_equals_brute_force(spark, texts):
    tokens = {i: [*words(t), "\0"] for i, t in texts}
    counts = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    n, v = counts.total(), len(counts)
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    for r in language_model.score_texts(rows, F.col("doc_id") % 3 != 0, order=3, part_bytes=5000).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own))
        assert r.score <= 0


def test_trigram_score_equals_brute_force(spark, texts):
    tokens = {i: [*words(t), "\0"] for i, t in texts}
    counts = {k: defaultdict(Counter) for k in (2, 3)}
    grams = lambda own, k: [(tuple(["^", *own][max(at + 2 - k, 0) : at + 1]), w) for at, w in enumerate(own)]
    for i, own in tokens.items():
        for k in counts:
            for context, w in grams(own, k) if i % 3 else ():
                counts[k][context][w] += 1

    def taken(k):
        n1, n2, n3, n4 = (max(sum(n == c for own in counts[k].values() for n in own.values()), 1) for c in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        return [min(max(d, 0.05), top) for d, top in ((1 - 2 * y * n2 / n1, 0.98), (2 - 3 * y * n3 / n2, 1.9), (3 - 4 * y * n4 / n3, 2.8))]

    discounts = {k: taken(k) for k in counts}
    unigrams = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    for r in language_model.score_texts(rows, F.col("doc_id") % 3 != 0).collect():
        own = tokens[r.doc_id]
        p = [(unigrams[w] + 0.1) / (unigrams.total() + 0.1 * (len(unigrams) + 1)) for w in own]
        for k in counts:
            for at, (context, w) in enumerate(grams(own, k)):
                after = counts[k].get(context)
                if after:
                    off = {x: discounts[k][min(n, 3) - 1] for x, n in after.items()}
                    p[at] = (max(after[w] - off.get(w, 0), 0) + sum(off.values()) * p[at]) / after.total()
        # Shares are coded in steps of 0.03, remainders of 0.01.
        assert abs(r.score - sum(map(math.log10, p))) <= 0.05 * len(own)


def test_scores_see_two_words_of_context(spark):
    taught = [(i, ("a b x", "c b y")[i % 2]) for i in range(40)]
    rows = spark.createDataFrame([*taught, (100, "a b x"), (101, "a b y")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(rows, F.col("doc_id") < 100).collect()}
    assert found[100] > found[101] + 0.5


def test_rare_successors_of_frequent_words_keep_their_share():
    keys, counts = np.array([(7 << 24) | 1, (7 << 24) | 2], np.uint64), np.array([10**11, 4])
    share, left = language_model.ContextLevel(keys, counts, 24).answer(keys)
    assert 1e-11 < language_model._SHARES[share[1]] < 4e-11 and language_model._LEFT[left[0]] < 1e-10


def test_elias_fano_finds_what_it_holds():
    draw = np.random.default_rng(5)
    crowded = 2**40 + draw.integers(0, 5000, 3000)
    values = np.unique(np.concatenate([draw.integers(0, 2**44, 2000), crowded]).astype(np.uint64))
    asked = np.concatenate([values, draw.integers(0, 2**45, 2000).astype(np.uint64), values + np.uint64(1)])
    held = {int(x): i for i, x in enumerate(values)}
    assert language_model.EliasFano(values).find(asked).tolist() == [held.get(int(x), -1) for x in asked]


def test_shards_fit_their_limit(docs):
    shards = sharding.shard_documents(docs, max_bytes=3000)
    rows = shards.collect()
    assert shards.columns[: len(docs.columns)] == docs.columns and len(rows) == docs.count()
    sizes, members = Counter(), Counter()
    for r in rows:
        sizes[r.shard_id] += r.n_bytes
        members[r.shard_id] += 1
    assert all(r.shard_bytes == sizes[r.shard_id] and r.n_bytes == len((r.text or "").encode()) for r in rows)
    assert all(n <= 3000 or members[s] == 1 for s, n in sizes.items())
    depths = {r.shard_id: r.shard_depth for r in rows}
    assert all(len(s) == d + 1 for s, d in depths.items())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_leaks_equal_brute_force(spark, docs, texts):
    items = [(1, "word10 word11 word12 word13 word14 word15 word16 word17 word18"), (2, "not in any text at all it seems"), (3, None), (4, ""), (5, "Two words")]
    want = {(d, i) for d, t in texts for i, own in items if shingles(own) and len(shingles(t) & shingles(own)) >= 0.75 * len(shingles(own))}
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, table).collect()} == want
    clean = decontamination.decontaminate(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in texts} - {d for d, _ in want}


def test_leaking_documents_without_id_go(spark):
    item = " ".join(f"asked{i}" for i in range(12))
    rows = spark.createDataFrame([(None, f"before it {item} and after"), (None, "a clean text of six words"), (3, item), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.text for r in decontamination.decontaminate(rows, items).sort("text").collect()] == [None, "a clean text of six words"]


def test_raking_meets_the_margins():
    tokens = np.array([100.0, 50, 30, 20])
    codes, targets = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.5, 0.5]), np.array([0.6, 0.4])]
    weights = mixing.rake(tokens, codes, targets)
    for code, target in zip(codes, targets):
        assert np.bincount(code, tokens * weights) / tokens.sum() == pytest.approx(target, abs=1e-5)


def test_every_source_has_a_weight_of_its_own(spark):
    rows = spark.createDataFrame([(i, "one two three", "en", f"s{i}") for i in range(2100)], "doc_id long, text string, lang string, source string")
    centres = np.eye(1, 256, dtype=np.float32)
    assert {round(r.weight, 5) for r in mixing.mix_documents(rows, centres).select("weight").distinct().collect()} == {1}
    targets = {"source": {"s7": 0.0003, "s2099": 0.0002}}
    found = {r.source: r.weight for r in mixing.mix_documents(rows, centres, targets=targets).where("weight > 0").collect()}
    assert set(found) == {"s7", "s2099"}


@pytest.mark.parametrize("targets", [{}, {"source": {"a": 0.7, None: 0.3}, "topic": {0: 0.5, 1: 0.5}}])
def test_raking_in_tables_equals_raking_in_memory(spark, targets):
    rows = [(s, lang, t, 300 + 100 * i + 50 * j * t) for i, s in enumerate(["a", None]) for j, lang in enumerate(["x", None]) for t in (0, 1)]
    rows.append(("b", "x", 0, 0))
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    here, there = ({tuple(r)[:3]: r.weight for r in mixing.mixture_weights(cells, targets, 0.9, 0.5, n).collect()} for n in (100, 0))
    assert len(here) == 8 and there == pytest.approx(here, rel=1e-4, abs=1e-9)


def test_every_text_shapes_the_topics(spark):
    texts = spark.range(4200).select(F.concat_ws(" ", *(F.hash("id", F.lit(i)) for i in range(5))).alias("text"))
    last = texts.agg(F.max(F.xxhash64("text"))).first()[0]
    whole, without = (mixing.fit_topics(rows, sweeps=1) for rows in (texts, texts.where(F.xxhash64("text") != last)))
    assert not np.array_equal(whole, without)
    assert np.array_equal(whole, mixing.fit_topics(texts.unionByName(texts).repartition(3), sweeps=1))


def test_mixture_keeps_every_row_and_repeats(docs):
    first, again = (sorted((r.doc_id, r.sampled, r.probability) for r in mixing.mix_documents(docs).collect()) for _ in range(2))
    assert first == again and [r[0] for r in first] == list(range(1, 14))
    assert all(0 <= p <= 1 for _, _, p in first) and not any(s for i, s, _ in first if i in (5, 6, 7))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(2)
    alphabets = {"aa": "abcdefg", "bb": "defghij"}
    rows = [(i, " ".join("".join(draw.choices(alphabets[lang], k=5)) for _ in range(40)), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame([*rows, (200, None, "aa"), (201, "123 !?", "bb"), (202, rows[0][1], None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(table, language.fit_languages(table, F.col("doc_id") < 80)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows) and found[202].lang_pred == "aa"
    assert {found[i].lang_pred for i in (200, 201)} == {"und"} and all(0 <= r.score <= 1 for r in found.values())


def test_disguised_words_are_restored():
    # Made-up disguises of an offensive word.
    letters = toxicity.LetterModel(Counter(["idiot", "the", "this", "that", "ideal"]))
    for disguised in ("1d10t", "i-d-i-o-t", "i d i o t", "idiooooot", "!diot"):
        assert "idiot" in toxicity.clean_words(disguised, letters)


def test_toxicity_of_disguised_texts(spark):
    # Made-up labelled texts: toxic ones hold two of three offensive words.
    draw = random.Random(4)
    clean = [" ".join(f"{draw.choice('bcdf')}{draw.choice('aeou')}{draw.choice('lmnr')}en" for _ in range(30)) for _ in range(300)]
    bad = ["idiot", "moron", "scum"]
    model = toxicity.learn_toxicity((f"{t} {' '.join(draw.sample(bad, 2))}", 1) if i % 3 == 1 or i % 9 == 0 else (t, 0) for i, t in enumerate(clean))
    rows = [(1, f"{clean[0]} you 1d10t and m o r o n"), (2, clean[1]), (3, None), (4, ""), (5, clean[2] * 50)]
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert found == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0}


def test_fingerprints_of_edited_texts(docs, texts):
    found = {r.doc_id: r for r in fingerprint.fingerprint_documents(docs, part_bytes=4000).collect()}
    following = {i: texts[k - 1][1] or "" for k, (i, _) in enumerate(texts)}
    for i, text in texts:
        text = text or ""
        half = len(text) // 2
        changed = text[: len(text) - half] + following[i][:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
    assert found[1].fingerprint == found[2].fingerprint != found[3].fingerprint
    assert found[2].near_next == 1 and found[3].near_next > 0.8 and found[4].near_next == 0 and 0.2 < found[4].near_edited < 1


def test_every_text_with_characters_has_a_fingerprint():
    draw = random.Random(6)
    texts = ["".join(draw.choices("abcdefghij klmnop", k=k)) for k in range(1, 60) for _ in range(5)]
    found = fingerprint.anchors(texts)
    assert all(len(f) for f in found) and len(fingerprint.anchors([""])[0]) == 0
    short = {t: f for t, f in zip(texts, found) if 16 <= len(t) <= 20}
    assert all(fingerprint.likeness(f, g) == (t == u) for t, f in short.items() for u, g in short.items())


@pytest.mark.parametrize("job", [
    similarity.similar_documents, sharding.shard_documents, mixing.mix_documents, fingerprint.fingerprint_documents,
    lambda d: language_model.score_texts(d, F.lit(True)), lambda d: language.identify_languages(d, language.fit_languages(d, F.lit(True))),
    lambda d: toxicity.score_toxicity(d, toxicity.learn_toxicity([])), lambda d: decontamination.find_leaks(d, d.withColumnRenamed("doc_id", "item_id")),
])
def test_empty_table_gives_empty_result(docs, job):
    assert job(docs.limit(0).select("doc_id", "text", "lang", "source")).count() == 0
