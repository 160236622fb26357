from __future__ import annotations

import random

import pytest

SYLLABLES = ["ba", "de", "ki", "lo", "mu", "ra", "se", "ti", "vo", "zu"]


def prose(seed: int, words: int) -> str:
    """Invented text."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(words))


@pytest.fixture()
def odd_docs(spark):
    """Documents with nulls, empty and very long texts, copies, repeated rows and columns with clashing names.

    All texts, the credentials among them too, are made up for these tests.
    """
    long, plain, passage = prose(1, 20_000), prose(2, 80), prose(3, 40)
    near = plain.rsplit(" ", 1)[0] + " other"
    texts = [None, "", " \n\t", "12 !?", "Ba", plain, plain, near, near.upper(), long, passage, f"{prose(4, 30)} {passage}\n{passage}"]
    rows = [(i, x, "aa" if i % 2 else None, i) for i, x in enumerate(texts)]
    rows += [rows[5], (None, plain, "aa", 0), (None, None, None, None)]  # a repeated row and rows without an id
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row_key long")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.limit(0)
