"""Synthetic text data and helpers for the corpus tests."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï ÇÖDE x 漢字 😀 y",
    "a\x00b",
    "z" * 300,
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words. In practice, different seeds produce no shared phrases."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_random_words(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    edits = dict(
        zip(
            random.Random(seed).sample(range(len(words)), n_edits),
            generate_words(10**9 + seed, n_edits),
        )
    )
    return [edits.get(position, word) for position, word in enumerate(words)]


def fold_case(body: str | None) -> str:
    return (body or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(body: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", body or "")
