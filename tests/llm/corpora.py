"""Helpers for generating small synthetic corpora and comparing rows in tests."""

import random

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no mu".split(),
    "bb": "sch ein ung ver ge ber lich keit ß ü".split(),
    "cc": "eau oi é è que ment ou ç aux elle".split(),
}


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate text from random syllables in one of three synthetic languages."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by random tokens."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def collect_sorted_rows(df) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
