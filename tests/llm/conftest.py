"""Small tables of invented rows, odd ones among them."""

import pytest

# Made up for the tests: blank, missing, repeated, very long and non-ASCII texts.
TEXTS = [
    None, "", " \n\t ", "one", "Two words", "Ünïcode ßtraße 日本語 😀 done", "x" * 5000, "a b " * 3000, "line\nline\n\nline of text\n",
    "the quick brown fox jumps over the lazy dog and runs far away from here",
    "the quick brown fox jumps over the lazy dog and runs far away from here",
    "The quick brown fox jumps over the lazy dog and runs far away from home",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with a repeated row, a null id, null columns and a column that clashes with results."""
    rows = [(i, t, None if i == 3 else "en", f"s{i % 2}", "kept") for i, t in enumerate(TEXTS)]
    rows += [rows[9], (None, "a text without an id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
