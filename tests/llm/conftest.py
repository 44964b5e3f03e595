"""Small made-up tables for the text operators, written as the jobs expect them."""

import pytest

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "line\nbreaks\t\ttabs", "Zürich ▁ naïve ﬁ", "the same text", "the same text", "x" * 5000, "word " * 3000]


@pytest.fixture
def odd_documents(spark):
    """Made-up documents: null, empty, blank, repeated and long texts, and a column named like a result."""
    rows = [(i, t, None, None, i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long")


@pytest.fixture
def folder(tmp_path):
    """Writes tables given by name into a new folder and returns its path."""
    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write
