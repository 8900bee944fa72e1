"""Removal of repeated passages against counting every window in plain Python."""

import random
from collections import Counter

import pytest

from serprank.llm import passages
from tests.llm.corpus import SCHEMA, WORD, odd_texts, rows, sentence


def removed(texts, width):
    words = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - width + 1) if count[tuple(w[i : i + width])] > 1 for k in range(width)}
        out.append((len(w), gone, " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("width", [1, 4, 35, 60])
def test_every_repeated_window_goes(spark, width):
    rng = random.Random(width)
    passage = [sentence(rng, width + k).split(" ") for k in (-1, 0, 1, 40)]
    texts = odd_texts() + ["x " * 200, "a b c " * 60, "a b c " * 60]
    for _ in range(60):
        words = sentence(rng, rng.choice([3, 40, 400])).split(" ")
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passage)
        texts.append(" ".join(words))
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    docs = spark.createDataFrame(rows(texts), SCHEMA).repartition(3)
    got = {r.doc_id: r for r in passages.without_repeats(docs, width).collect()}
    want = removed(texts, width)
    assert len(got) == len(texts) and any(gone for _, gone, _ in want)
    for i, (n, gone, kept) in enumerate(want):
        r = got[i]
        assert (r.n_words, r.n_removed, r.kept, r.text) == (n, len(gone), kept, texts[i])
        assert [k for a, b in r.removed for k in range(a, b)] == sorted(gone)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(50)))
    row = (None, text, None, None, None, "x", 1)
    twice = passages.without_repeats(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert [(r.n_removed, r.kept, r.key) for r in twice] == [(50, "", "x")] * 2
    assert [r.n_removed for r in passages.without_repeats(spark.createDataFrame([row], SCHEMA)).collect()] == [0]
    empty = passages.without_repeats(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and "kept" in empty.columns
