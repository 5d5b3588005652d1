import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: words from a small stock, copies, odd white space, null and empty texts."""
    import random

    draw = random.Random(7)
    stock = [a + b for a in ("ka", "lo", "mi", "été", "ß") for b in ("", "ra", "tu", "n.", ",")]
    def line(n):
        return " ".join(draw.choice(stock) for _ in range(n))
    shared, passage = line(14), line(60)
    texts = [line(draw.randrange(1, 90)) + "\n" + draw.choice(["", shared, "  " + shared.upper().replace("É", "é") + "\t"]) for _ in range(60)]
    texts += [line(5) + " " + passage + line(draw.randrange(9)) for _ in range(5)]
    texts += [None, "", " \n\t", "a", texts[3], texts[3], texts[4] + " x", "wa " * 300, "é" * 150, "a\xa0  b\n\n c "]
    rows = [(i, t, "en", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, start long")


@pytest.fixture(scope="session")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}
