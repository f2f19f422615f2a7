"""Small tables for the document operators.  All texts are made up for the tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, with an extra column."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (5, "x" * 50_000),
            (6, "word " * 20_000), (7, "Ünïcode — 漢字 Σίγμας <|endoftext|> it's  fine\n\n"),
            (8, "a\x1cb it's 3.14 don't")]
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, id string")
