"""Spelling variants against a comparison of all words; all words are made up."""

import random
from collections import Counter

from panelkit.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(occurrences):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if v != w and _near(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts)


def _rows(df):
    return sorted((r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect())


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aabé") for _ in range(rng.randint(4, 8))) for _ in range(250)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "𝒳aaaa", "aaaa𝒳a", "caaaaa", "x" * 300, "x" * 299]
    occurrences = [w for w in words for _ in range(int(3 * 2 ** rng.uniform(-1, 6)))] + [None, ""]
    df = spark.createDataFrame([(w,) for w in occurrences], "word string").repartition(5)
    want = plain_variants(occurrences)
    assert _rows(spelling.spelling_variants(df)) == want
    assert any(form and root != form for _, form, root, *_ in want)  # some forms have forms themselves
    assert spelling.spelling_variants(df.where("word = 'none'")).collect() == []


def test_words_are_runs_of_letters(make_docs, odd_texts):
    texts = [*odd_texts, "Straße, STRASSE; straße2x naïve-É ×÷"]
    got = {}
    for r in spelling.letter_runs(make_docs(texts)).collect():
        got.setdefault(r.doc_id, []).append(r.word)
    assert got[len(texts) - 1] == ["straße", "strasse", "straße", "x", "naïve", "É", "×÷"]
    assert 0 not in got and 1 not in got and got[3] == ["one"]
