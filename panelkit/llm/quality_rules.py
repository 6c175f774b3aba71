"""Rule-based document quality, with the rules run as a short-circuit cascade.

A document is rejected as soon as one rule fails, so the order of the rules
decides how much is computed, never what is kept. The order comes from a random
sample: each rule is timed on it and its rejections are counted, and the rules
with the most rejections per second go first. The time that a rule which does
nothing takes is Spark's own, and is taken off.

Everything runs on built-in functions over one document at a time. There is no
shuffle, so copies and large sources have no effect on the balance of tasks.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.exprs import let, pieces_of, text_or_empty, window_hashes
from panelkit.runtime import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: The sample that only orders the rules: so many texts, each of so many characters at most.
SAMPLE_ROWS = 1_000
SAMPLE_TEXT_CHARS = 20_000
#: At most one row in so many is looked at for it.
SAMPLE_SPREAD = 10
TIMINGS = 3


class Document:
    """What a rule may look at: the text and its words, both computed once, and counts made from them."""

    def __init__(self, text: Column, n_spaces: Column, words: Column):
        self.text, self.n_spaces, self.words = text, n_spaces, words
        self.n_words = F.size(words)

    def word_chars(self) -> Column:
        return F.length(self.text) - self.n_spaces

    def n_symbols(self) -> Column:
        return F.length(F.regexp_replace(self.text, f"[^{SYMBOLS}]+", ""))

    def n_dup_lines(self) -> Column:
        """Lines with a word that equal an earlier line."""
        return let(
            F.filter(F.split(self.text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        )

    def n_repeat_words(self, width: int = REPEAT_WINDOW) -> Column:
        """Words inside any ``width``-word window that occurs twice or more, first one included."""
        hashes = F.transform(self.words, lambda w: F.xxhash64(w))
        return let(
            let(hashes, lambda h: window_hashes(h, width)),
            lambda windows: F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
                _covered(windows, width)
            ),
        )


class CountedDocument(Document):
    """A document whose counts are already computed, as fields of a struct."""

    def __init__(self, doc: Document, counts: Column):
        super().__init__(doc.text, doc.n_spaces, doc.words)
        self.word_chars = lambda: counts["word_chars"]
        self.n_symbols = lambda: counts["n_symbols"]
        self.n_dup_lines = lambda: counts["n_dup_lines"]
        self.n_repeat_words = lambda: counts["n_repeat_words"]


def with_document(text: Column, body: Callable[[Document], Column]) -> Column:
    """Split ``text`` once and hand it to ``body``."""

    def split(t: Column) -> Column:
        return let(
            pieces_of(t),
            lambda pieces: let(F.array_remove(pieces, ""), lambda words: body(Document(t, F.size(pieces) - 1, words))),
        )

    return let(text_or_empty(text), split)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Document], Column]


def _covered(windows: Column, width: int) -> Column:
    """Positions covered by windows whose hash occurs again.

    Sorting brings equal hashes together. The starts of the repeated windows,
    in order, each cover up to the next start or ``width`` words.
    """
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def repeated(rows: Column) -> Column:
        return F.filter(
            rows,
            lambda row, i: F.coalesce(row["h"] == F.get(rows, i - 1)["h"], F.lit(False))
            | F.coalesce(row["h"] == F.get(rows, i + 1)["h"], F.lit(False)),
        )

    def cover(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    return let(
        ranked,
        lambda rows: let(F.sort_array(F.transform(repeated(rows), lambda row: row["at"])), cover),
    )


def _same_as_previous(words: Column) -> Column:
    return F.size(F.filter(words, lambda w, i: F.coalesce(w == F.get(words, i - 1), F.lit(False))))


def _digits(doc: Document) -> Column:
    return F.length(F.regexp_replace(doc.text, "[^0-9]+", ""))


BASE_RULES = (
    Rule("few_words", lambda d: d.n_words < MIN_WORDS),
    Rule("repeated_passages", lambda d: d.n_repeat_words() * 100 > d.n_words * MAX_REPEATED_PERCENT),
)

#: Shares of a document that prose does not reach, whatever its language.
SHAPE_RULES = (
    Rule("many_symbols", lambda d: d.n_symbols() * 10 > d.n_words),
    Rule("odd_word_length", lambda d: (d.word_chars() < d.n_words * 2) | (d.word_chars() > d.n_words * 14)),
    Rule("mostly_digits", lambda d: _digits(d) * 10 > d.word_chars() * 4),
    Rule("repeated_lines", lambda d: d.n_dup_lines() * 2 > F.size(F.split(d.text, "\n"))),
    Rule("stuttering", lambda d: _same_as_previous(d.words) * 10 > d.n_words * 3),
)


def cascade(rules: Sequence[Rule], doc: Document) -> Column:
    """True when no rule rejects; a rule is only computed if those before it passed."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(doc), F.lit(False)).otherwise(verdict)
    return verdict


def rejections_and_seconds(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text") -> dict[str, tuple[int, float]]:
    """How many documents of a random sample each rule rejects, and how long it takes by itself.

    The sample has at most ``SAMPLE_ROWS`` rows, each in ``SAMPLE_SPREAD`` read.
    """
    text = text_or_empty(docs[text_col])
    share = min(1.0, max(1 / SAMPLE_SPREAD, 2 * SAMPLE_ROWS / max(1, docs.count())))
    chosen = docs.select(text.alias("text")).sample(share, seed=1).where(F.length("text") <= SAMPLE_TEXT_CHARS)
    rows = chosen.limit(SAMPLE_ROWS).collect()  # reads no more partitions than it needs
    sample = materialize(docs.sparkSession.createDataFrame(rows, "text string").coalesce(1), "rule-sample")

    def timed(rejects: Callable[[Document], Column]) -> tuple[int, float]:
        def rejected() -> int:  # a new query each time: Spark would reuse the stages of an old one
            return sample.agg(F.count_if(with_document(F.col("text"), rejects)).alias("n")).collect()[0]["n"]

        n, seconds = rejected(), []  # compiles
        for _ in range(TIMINGS):
            began = time.perf_counter()
            rejected()
            seconds.append(time.perf_counter() - began)
        return n, min(seconds)

    # Looks at the words, so that splitting them is no rule's cost either.
    _, overhead = timed(lambda doc: doc.n_words < 0)
    found = {rule.name: timed(rule.rejects) for rule in rules}
    return {name: (rejected, max(1e-4, seconds - overhead)) for name, (rejected, seconds) in found.items()}


def by_rejection_per_cost(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text") -> list[Rule]:
    """Order ``rules`` by how many sample documents they reject per second.

    Timings vary between runs, and with them the order, but a document is kept
    under one order exactly when it is kept under any other.
    """
    worth = {name: rejected / seconds for name, (rejected, seconds) in rejections_and_seconds(docs, rules, text_col).items()}
    return sorted(rules, key=lambda rule: -worth[rule.name])


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    A NULL or empty text has no words and is rejected. Repeated rows are
    judged alike, and an empty table stays empty.
    """
    rules = by_rejection_per_cost(docs, BASE_RULES + SHAPE_RULES, text_col)
    return docs.where(with_document(docs[text_col], lambda doc: cascade(rules, doc)))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts, whether a base rule fails, and the verdict.

    The counts are needed for every row here, so only the shape rules are
    skipped where a document is already rejected. A NULL text counts as empty.
    """
    rules = by_rejection_per_cost(docs, SHAPE_RULES, text_col)

    def counted(doc: Document) -> Column:
        return F.struct(
            doc.n_words.cast("long").alias("n_words"),
            doc.word_chars().cast("long").alias("word_chars"),
            doc.n_symbols().cast("long").alias("n_symbols"),
            doc.n_dup_lines().cast("long").alias("n_dup_lines"),
            doc.n_repeat_words().cast("long").alias("n_repeat_words"),
        )

    def judged(doc: Document, counts: Column) -> Column:
        doc = CountedDocument(doc, counts)
        failed = ~cascade(BASE_RULES, doc)
        return F.struct(
            counts.alias("counts"),
            failed.alias("base_failed"),
            F.when(failed, F.lit(False)).otherwise(cascade(rules, doc)).alias("kept"),
        )

    m = with_document(docs[text_col], lambda doc: let(counted(doc), lambda counts: judged(doc, counts)))
    judged_docs = docs.select(docs[id_col].alias("doc_id"), m.alias("m"))
    return judged_docs.select("doc_id", "m.counts.*", "m.base_failed", "m.kept")


def quality_report(spark, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether to keep it."""
    return measure(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
