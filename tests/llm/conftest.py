"""The shared session, and small tables with nulls, repeated rows, ties, long texts and clashing column names."""

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, id string"
WORDS = "the quick brown fox jumps over a lazy dog while seven small birds watch from an old stone wall".split()


def text_of(seed: int, words: int) -> str:
    return " ".join(WORDS[(seed * 7 + k * k + k * seed) % len(WORDS)] for k in range(words))


@pytest.fixture(scope="session")
def docs(spark):
    """All text is made up for the tests."""
    shared = "This line stands in several documents."
    rows = [
        (1, f"{text_of(1, 30)}\n{shared}\nshort", "en"),
        (2, f"  {shared.upper()}\t\n{text_of(2, 25)}\nshort", "en"),
        (3, shared, None),
        (4, None, "en"),
        (5, "", "en"),
        (6, "\n\n", "de"),
        (7, text_of(7, 9000), "en"),
        (8, text_of(7, 9000), "en"),
        (9, "Größe ÉTÉ 12345 " * 40, "de"),
        (9, "Größe ÉTÉ 12345 " * 40, "de"),
        (None, f"{shared}\nwithout an id", "en"),
        (10, "write to ann@example.org or +1 (555) 010-0199, host 10.0.0.1, card 4111 1111 1111 1111", "en"),
    ]
    return spark.createDataFrame([(i, t, lang, "s", "x", "y") for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
