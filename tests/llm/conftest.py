import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Made-up texts: prose, copies, near copies, long and empty ones, odd spacing and scripts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(30, 200))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=60))
    near = prose[0].split(" ")
    near[20] = "changed"
    return [
        *prose, prose[1], prose[1], prose[2] + " " + passage, passage + " " + prose[3], " ".join(near),
        None, "", " ", "a", "\n\n  \t two  spaces \n and more ", "it's We'll 'rest", "x" * 5000, "ab" * 300,
        "Ünïcode — 漢字かな " * 40, "<|endoftext|> in a text", " ".join(rng.choices(words, k=9000)), "\x00\x1f odd \x85 bytes",
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Repeated rows and a missing id among them, and a column whose name differs in case only."""
    rows = [(i if i != 7 else None, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id bigint, text string, TEXT string")
