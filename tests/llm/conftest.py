"""Small invented documents that all corpus operators are tried on."""

from __future__ import annotations

import random

import pytest


def invented_rows() -> list[tuple]:
    """Documents made up for the tests: copies, near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abdeghilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(700)]
    passage = " ".join(rng.choice(words) for _ in range(60)) + "."
    rows = []
    for i in range(60):
        lines = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 45))).capitalize() + "." for _ in range(6)]
        if i % 4 == 0:
            lines.insert(rng.randint(0, 6), passage)
        rows.append((i, "\n".join(lines), f"s{i % 4}"))
    rows += [(100 + i, rows[i][1], "s0") for i in range(6)]
    rows += [(110 + i, rows[i][1].replace(" a", " b", 2) + " end", None) for i in range(10, 16)]
    rows += [(200, None, "s1"), (201, "", "s1"), (202, " \n\t ", None), (203, "one two", "s2"), (204, "ONE Two", "s2")]
    rows += [(205, "x " * 3000, "s3"), (206, "#$% | <|endoftext|> it's  we'LL café 中文 12 345\r\n\n", "s3")]
    rows += [rows[3], (None, rows[2][1], "s1"), (None, None, None)]
    return rows


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return invented_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents with extra columns named like results of the operators."""
    wide = [(*row, "extra", 1) for row in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, source string, kept string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
