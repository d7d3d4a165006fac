"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key block bucket size start end count score words step item cuts node parent group ticket budget target "
    "threshold epochs stays first digest text_hash findings nearest noise owner a.b"
).split()


def generate_words(
    seed: object, num_words: int, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    ]


def text(seed: object, num_words: int, alphabet: str = "abcdefghij") -> str:
    return " ".join(generate_words(seed, num_words, alphabet))


def split_words(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


# Nulls, blanks, duplicate rows and ids, boundary ids, unusual characters, and long or repetitive texts.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "ONE"),
    (6, text("twice", 40)),
    (6, text("twice", 40)),
    (7, text("same id", 30)),
    (7, text("other text", 30)),
    (None, text("no id", 30)),
    (None, None),
    (-(2**63), text("twice", 40)),
    (2**63 - 1, "\x00" * 70 + " \U0001f600é İ " * 20),
    (8, "z" * 100_000),
    (9, "a b " * 20_000),
    (10, text("long", 30_000) + " " + text("twice", 40)),
    (11, "12345 !!! ..."),
]
