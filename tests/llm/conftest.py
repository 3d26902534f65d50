import pytest

#: Made-up texts for the tests: copies, near copies, odd white space, and empty ones.
BASE = " ".join(f"word{i}" for i in range(60))


@pytest.fixture
def docs(spark):
    """A small made-up corpus with nulls, ties and columns that operators use as names themselves."""
    rows = [(1, BASE), (2, BASE.replace(" ", "\n ")), (3, BASE.replace("word30", "other")), (4, None), (5, ""), (6, "one two"),
            (7, "One  two"), (8, "short unlike text here"), (9, "1234 !!"), (10, BASE + " " + BASE.upper()), (12, "né▁x 日本 😀")]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", i, i) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node long, body long")
