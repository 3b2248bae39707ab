"""Small made-up documents with the odd rows that every operation has to take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, score string, unit int"
LETTERS = {"aa": "abcdefg", "bb": "mnopqrs"}


def prose(seed: int, words: int, lang: str = "aa") -> str:
    """Random words of a made-up language."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, repeated rows and ids, and columns named like internal ones."""
    texts = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(1, 60).upper()), (3, None), (4, ""), (None, prose(2, 40)), (None, None), (5, "?! 12"), (6, prose(3, 20_000)), (7, "x"), (7, "ab cd"), (8, "é ü 漢字 \U0001f600")]
    return [(i, t, "aa" if t else None, None, len(t or ""), "clash", None, 1) for i, t in texts]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
