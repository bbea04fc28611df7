"""Synthetic text generators for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ka lo mi ne su ra te vo bi du fa ge ho ju pé rü an el or is".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"{generate_text(rng, 1)}x"
    return " ".join(tokens)
