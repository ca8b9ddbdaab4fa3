"""Small documents that the tests build themselves; all texts are made up."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def words(rng, n, letters):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """NULLs in every column, empty and long texts, a repeated row, ties and a
    column named like a result."""
    rng = random.Random(7)
    long_text = words(rng, 6000, "abcdefgh")
    return [
        (1, "plain words here", "aa", "s1", "x"),
        (1, "plain words here", "aa", "s1", "x"),
        (2, None, "aa", "s1", None),
        (3, "", None, None, "y"),
        (4, " \n\t ", "bb", "s2", "y"),
        (None, "a text without an id", "bb", "s2", "z"),
        (5, long_text, "bb", "s2", "z"),
        (6, long_text, None, None, "z"),
        (7, "12345 !!! \U0001f600", "aa", "s3", "z"),
    ]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
