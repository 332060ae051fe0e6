"""Texts made up for the tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, size string, score double, row long, key string"


def texts(n=60, seed=3):
    """Prose of made-up words with copies, near copies, repeated lines and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice(["ta", "ri", "no", "sel", "é", "Um"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    out = []
    for i in range(n):
        if i % 5 == 4:
            copy = out[-2].split(" ")
            if i % 2:
                copy[len(copy) // 2] = "changed"
            out.append(" ".join(copy))
        else:
            lines = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 40))) for _ in range(rng.randint(1, 4))]
            out.append("\n".join([*lines, lines[0]] if i % 7 == 0 else lines))
    return [*out, None, "", " \n\t ", "one", "One", "two words", "a b c", "x  y", "ÀB cd\r\nef",
            "same " * 3000, "| | |", "end.", "ab<|endoftext|>cd <|endoftext|> e"]


def documents(spark, extra=()):
    """Documents whose other columns have names that operators use themselves."""
    found = [*enumerate(texts()), *extra]
    rows = [(i, text, None if i % 9 == 0 else f"s{i % 4}", "x", 0.5, 1, "k") for i, text in found]
    return spark.createDataFrame(rows, SCHEMA)
