"""Builders for small text DataFrames. All text, including the toxic words, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.rows import make_df

SYLLABLES = ["ba", "de", "fi", "go", "hü", "ka", "lé", "mi", "no", "pu", "ra", "so"]
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
TOXIC_WORDS = ["zorblax", "quixnit", "vexwart"]

# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = (
    "score size shard slot bucket label kept row rows id item position length held_out text_hash component_id "
    "n_tokens host content subtrees vector rank count payload"
).split()

# (`doc_id`, `text`) rows: null, empty and blank text, a null ID, a duplicate row,
# and very long texts with and without spaces.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a row without an id"),
    (9004, "the same row twice 😀"),
    (9004, "the same row twice 😀"),
    (9005, " ".join(f"w{i}." for i in range(300_000))),
    (9006, "x" * 50_000),
]


def sentence(draw: random.Random) -> str:
    words = [
        draw.choice(WORDS[: draw.choice([12, 156, len(WORDS)])])
        for _ in range(draw.randint(5, 12))
    ]
    return " ".join(words).capitalize() + "."


def generate_text(draw: random.Random, num_sentences: int = 8) -> str:
    return " ".join(sentence(draw) for _ in range(num_sentences))


def insulting(draw: random.Random) -> str:
    """Generate text in which one sentence contains a toxic word."""
    return f"{generate_text(draw, draw.randint(1, 6))} {sentence(draw)[:-1]} {draw.choice(TOXIC_WORDS)}. {generate_text(draw, 3)}"


def junk(draw: random.Random) -> str:
    text = generate_text(draw)
    return draw.choice(
        [
            text.upper(),
            text.replace(" ", " | "),
            text.replace(" ", "### "),
            f"{sentence(draw)}\n" * 9,
        ]
    )


def table(rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns to expose column name collisions in operators."""
    return make_df(rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def documents(rows: Iterable[tuple]) -> DataFrame:
    return table(rows, "doc_id long, text string")


def pages(rows: Iterable[tuple]) -> DataFrame:
    return table(rows, "page_id long, url string, html string")
