"""Synthetic text data for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\n\n  words \u00a0 apart\u2003 ",
    "ΣΟΦΟΣ İstanbul e\u0301 \u0301 naïve 😀 漢字かな \x00 it's <|endoftext|> 's",
    "x" * 5000,
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words of two to four syllables. Word trigrams are unlikely to repeat by chance."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))
