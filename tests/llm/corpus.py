"""Small made-up documents for the corpus tests, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

PASSAGE = "seven grey herons stood along the cold river bank while nobody on the bridge looked up from work"


def prose(seed: int, n: int = 120) -> str:
    """Invented sentences with English function words."""
    r = random.Random(seed)
    words = ["the", "of", "and", "to", "in", "is", "that", "for"]
    syllables = ["ka", "lo", "mi", "ter", "son", "vel", "dra", "pun"]
    out = []
    for i in range(n):
        w = r.choice(words) if r.random() < 0.4 else "".join(r.choices(syllables, k=r.randint(1, 4)))
        out.append(w + ("." if i % 12 == 11 else ""))
    return " ".join(out) + "."


def odd_rows() -> list[tuple]:
    """Null, empty, blank, very long, repeated and look-alike texts; two rows share a key."""
    long = " ".join(prose(i) for i in range(150))
    texts = [
        None,
        "",
        " \n\t ",
        "!?",
        "one",
        "One two three",
        prose(1),
        prose(1),
        prose(1).replace("the", "that", 1),
        prose(2) + " " + PASSAGE + ". " + prose(3),
        PASSAGE.upper(),
        long,
        "A\x00b \x1f c\x0bd",
        "Ünï cödé K İ 中文 😀 " * 20,
        "x" * 5000,
        ("again and again. " * 60).strip(),
        "line one here\n" * 30,
        "<|endoftext|> it's  <|endoftext|>",
    ]
    rows = [(i, t, "en" if i % 3 else None, "s", None) for i, t in enumerate(texts)]
    return [*rows, rows[6], (6, "another text under a used key", "en", "s", 1)]
