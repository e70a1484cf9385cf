import pytest

LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents: null and empty texts, a very long one, repeated rows, null ids and a clashing column."""
    passage = " ".join(f"common{i}" for i in range(60))
    rows = [
        (1, f"start one {passage} end one"), (2, f"Other words {passage} and more"), (3, None), (4, ""), (5, " \n\t "), (6, LONG),
        (7, "the cat sat on the mat"), (7, "the cat sat on the mat"), (8, "The CAT sat on the mat"), (None, f"no id {passage}"),
        (9, "Été naïve 日本語 <|endoftext|> don't 12"), (100, "the cat sat on the mat"),
    ]
    source = ["a", "b", None]
    return spark.createDataFrame(
        [(i, t, "en" if k % 2 else None, source[k % 3], 0, "x") for k, (i, t) in enumerate(rows)],
        "doc_id long, text string, lang string, source string, n_chars long, row string")


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
