import pytest


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with odd rows: null, blank, short, repeated, very long and one word long."""
    words = [f"word{i}" for i in range(400)]
    base = " ".join(words[:60])
    return [
        (1, base), (2, base), (3, base.replace("word59", "changed")), (4, " ".join(words[100:160])), (5, None), (6, ""), (7, " \n\t "),
        (8, "Two Words"), (9, "two words"), (10, "x" * 20_000), (11, " ".join(words * 30)), (12, "ünï cödé – 漢字 text 😀"), (13, " ".join(words[160:230])),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with sources, languages (some null) and columns whose names operators use themselves."""
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, f"s{i % 3}", i, i, "kept") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, hash long, cell long, part string")
