"""Small documents made up for the tests, with the odd rows that real tables hold."""

import random

import pytest

COLUMNS = "doc_id long, text string, source string, lang string, n_tokens long, id long, row string"


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(["alpha", "bravo", "Delta,", "echo", "fox", "Golf", "hôtel", "india."])
                    + rng.choice(["", "s", "ing"]) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Text by id: copies, near copies, a shared passage, null, empty, blank, short and long ones."""
    long = prose(1, 300)
    return {1: long, 2: long, 3: long.replace("fox ", "cat ", 1), 4: prose(2), 5: None, 6: "", 7: " \n\t ",
            8: "two words", 9: "two words", 10: prose(3) + "\n" + long[:200], 11: "é" * 90, 12: prose(4, 20000),
            13: "á <|endoftext|> ▁x  y\r\n\x1c \U0001F600 ß İ"}


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], "en" if i % 2 else None, 7, None, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
