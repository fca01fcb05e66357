"""Small made-up texts that the corpus operators are tested on."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone light paper green walks under over house window quiet seven blue der und la que".split()


def prose(seed: int, n: int) -> str:
    """Made-up prose of n words, with line breaks and full stops."""
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + str(r.randrange(300) or "") + r.choice([" ", " ", " ", "  ", ".\n", "\t"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, other kinds of space, repeats, accents and a long text."""
    return [
        None, "", " \n\t ", "one", "a b c a b c a b c", "x y z w", "same\nsame\n\n \nsame", "É à ß \x1f ümlaut",
        "# * $ % & | < >", "w " * 70, prose(1, 60), prose(1, 60), prose(2, 4000), "<|turn|> <\\|end|> </s>",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with extra columns named like results."""
    rows = [(i, t, "n", 1.5) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, score double")
