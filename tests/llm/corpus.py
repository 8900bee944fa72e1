"""Small made-up corpora and plain Python versions of what the operators compute."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text: str | None) -> str:
    """A-Z in lower case; other capitals stay."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Texts at the edge of what a corpus holds; all content is made up for the tests."""
    return [None, "", " ", "\n\n", "one", "One", "two words", "tab\tand\x0bother\x0cspace", "é" * 3000, "a " * 5000, "\x00\x1f", "中文 文字 🙂 word"]


def near_copies(rng: random.Random, base: int, copies: int) -> list[str]:
    """Texts with exact copies, copies with a few changed words, and unrelated texts."""
    out = []
    for _ in range(base):
        words = sentence(rng, rng.choice([3, 6, 40, 200])).split(" ")
        out.append(" ".join(words))
        for _ in range(rng.randint(0, copies)):
            changed = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                changed[rng.randrange(len(words))] = "new" + str(rng.randrange(100))
            out.append(" ".join(changed).upper() if rng.random() < 0.2 else " ".join(changed))
    return out


def rows(texts: list[str | None]) -> list[tuple]:
    """Documents with ids, and two columns whose names the operators use inside."""
    return [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", i) for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `key` string, `size` int"
