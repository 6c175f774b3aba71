"""Periodic runs against a plain search; all texts are made up."""

import random

import numpy as np
import pytest

from panelkit.llm.repetitions import periodic_runs, runs_of, squares


def plain_runs(words, least):
    """Every stretch with its smallest period that cannot be extended."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def _texts(seed, count=150):
    rng = random.Random(seed)
    for _ in range(count):
        words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            piece = [rng.randrange(4) for _ in range(rng.randint(1, 9))]
            at, n = rng.randrange(len(words) + 1), rng.randint(1, 40)
            words[at:at] = (piece * n)[:n]
        yield words


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_match_a_plain_search(least):
    for words in _texts(least):
        assert runs_of(np.array(words, dtype=np.int64), least) == plain_runs(words, least), words


def test_fibonacci_words_have_many_nested_runs():
    a, b = [0], [0, 1]
    while len(b) < 300:
        a, b = b, b + a
    assert runs_of(np.array(b), 2) == plain_runs(b, 2)


def test_every_square_is_one():
    for words in _texts(7, 40):
        for end, length, distance in squares(words):
            assert length >= distance > 0
            assert words[end - length + 1 : end + 1] == words[end - length + 1 - distance : end + 1 - distance]


def test_long_loops_stay_fast():
    words = np.concatenate([np.arange(5000), np.tile(np.arange(700), 40), np.zeros(20000, dtype=int), np.arange(5000)])
    assert runs_of(words) == [(5000, 28001, 700), (33000, 20001, 1)]


def test_documents_collapse_to_one_period(make_docs, odd_texts):
    loop = " ".join(["a b\tc"] * 5)
    texts = [*odd_texts, f"x {loop} y", f"x {loop} y"]
    got = periodic_runs(make_docs(texts)).collect()
    assert len(got) == len(texts)
    for row in got:
        words = (texts[row.doc_id] or "").encode().split()
        runs = plain_runs(words, 12)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    by_id = {r.doc_id: r for r in got}
    assert by_id[len(texts) - 1].collapsed == "x a b c y" and by_id[0].collapsed == ""


def test_empty_table_has_no_rows(make_docs):
    assert periodic_runs(make_docs(["x"]).where("doc_id < 0")).collect() == []
