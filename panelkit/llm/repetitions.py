"""Passages that repeat with a fixed period, such as looping text and pasted blocks.

A run is a stretch of words equal to itself when moved by its period, at least
twice as long as that, and not part of a longer such stretch. The words are
appended one by one to a suffix automaton. Its suffix links form a tree, in
which the path from a prefix to the root stands for all its suffixes, and each
piece of a path is coloured with the place where its suffixes last ended.
Appending a word recolours one path, by the access step of a link-cut tree. An
old colour says that suffixes up to some length also ended a distance earlier.
Where that distance is no longer than they are, two equal blocks meet: a
square. Compared word by word to both sides, it becomes a run.

Only words inside repeated phrases can belong to a run, so numpy first finds
the stretches that such phrases cover, and the automaton sees only those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from panelkit.llm import bpe

#: Words in the shortest run that counts.
LEAST_WORDS = 12
#: An odd multiplier that spreads the numbers of neighbouring words over 64 bits.
SPREAD = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]  # start, length and period, in words


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each prefix. State 0 is the empty text."""
    follow: list[dict[int, int]] = [{}]
    link, length, prefixes, last = [-1], [0], [], 0
    for word in words:
        state, at = len(length), last
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at >= 0:
            other = follow[at][word]
            if length[other] != length[at] + 1:
                copy = len(length)
                follow.append(follow[other].copy())
                length.append(length[at] + 1)
                link.append(link[other])
                link[other] = copy
                while at >= 0 and follow[at].get(word) == other:
                    follow[at][word] = copy
                    at = link[at]
                other = copy
            link[state] = other
        prefixes.append(state)
        last = state
    return link, length, prefixes


def squares(words: list[int]) -> Iterator[Run]:
    """(end, length, distance): the ``length`` words up to ``end`` also stand ``distance`` words earlier.

    The distance is the smallest for that length and does not exceed it. Every
    run's last word is the end of at least one square.
    """
    above, length, prefixes = suffix_automaton(words)
    # Each coloured piece of a path is a splay tree ordered by depth; its root holds the colour.
    shallower, deeper, colour = [0] * len(length), [0] * len(length), [-1] * len(length)

    def lift(node: int) -> None:
        parent = above[node]
        top = above[parent]
        if shallower[top] == parent:
            shallower[top] = node
        elif deeper[top] == parent:
            deeper[top] = node
        else:
            colour[node] = colour[parent]
        if shallower[parent] == node:
            inner = shallower[parent] = deeper[node]
            deeper[node] = parent
        else:
            inner = deeper[parent] = shallower[node]
            shallower[node] = parent
        if inner:
            above[inner] = parent
        above[parent], above[node] = node, top

    for end, node in enumerate(prefixes):
        below = 0
        while node:
            while (parent := above[node]) and (shallower[parent] == node or deeper[parent] == node):
                top = above[parent]
                if top and (shallower[top] == parent or deeper[top] == parent):
                    lift(parent if (shallower[top] == parent) == (shallower[parent] == node) else node)
                lift(node)
            last = colour[node]
            if last >= 0 and length[node] >= end - last:
                yield end, length[node], end - last
            if deeper[node]:
                colour[deeper[node]] = last
            deeper[node] = below
            below, node = node, above[node]
        colour[below] = end


def _extended(words: list[int], least: int) -> Iterator[Run]:
    """All runs of a stretch, each found once: a later square inside a known run of its period is skipped."""
    known: dict[int, int] = {}
    for at, length, period in squares(words):
        if known.get(period, 0) > at:
            continue
        start, end = at - length - period + 1, at + 1
        while start > 0 and words[start - 1] == words[start - 1 + period]:
            start -= 1
        while end < len(words) and words[end] == words[end - period]:
            end += 1
        known[period] = end
        if end - start >= least:
            yield start, end - start, period


def repeated_stretches(words: np.ndarray, phrase: int) -> list[tuple[int, int]]:
    """(start, end) of the stretches covered by phrases that occur again in the same stretch.

    Equal hashes of different phrases only make a stretch longer than needed.
    """
    phrases = np.zeros(max(0, len(words) - phrase + 1), dtype=np.uint64)
    for i in range(phrase):
        phrases = (phrases ^ words[i : i + len(phrases)].astype(np.uint64)) * SPREAD
        phrases ^= phrases >> np.uint64(29)
    places, stretch, found = np.arange(len(phrases)), np.zeros(len(phrases), dtype=np.uint64), None
    while True:
        hashes = phrases[places] + stretch * SPREAD
        order = hashes.argsort()
        same = np.diff(hashes[order]) == 0
        again = np.zeros(len(places), dtype=bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        places = places[again]
        if not len(places):
            return []
        breaks = np.nonzero(np.diff(places) > phrase)[0]
        starts, ends = places[np.append(0, breaks + 1)], places[np.append(breaks, len(places) - 1)] + phrase
        before, found = found, list(zip(starts.tolist(), ends.tolist(), strict=True))
        if found == before:
            return found
        stretch = np.searchsorted(starts, places, side="right").astype(np.uint64)


def runs_of(words: np.ndarray, least: int = LEAST_WORDS) -> list[Run]:
    """All runs of ``least`` words or more among numbered words, by start, then period."""
    found = []
    # A run repeats at least half of its words, in one piece, and such phrases cover all of it.
    for start, end in repeated_stretches(words, max(1, least // 2)):
        if end - start >= least:
            found += [(start + at, length, period) for at, length, period in _extended(words[start:end].tolist(), least)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, with every run cut to its first period."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join([words[i] for i in np.nonzero(keep)[0].tolist()])


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, its ``runs`` (``start``, ``length``, ``period``) and the ``collapsed`` text.

    Words lie between ASCII white space and are numbered from 0. A NULL or
    empty text has no runs and collapses to an empty text. Repeated rows are
    returned once each. Documents are searched where they lie, one at a time.
    """
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType(
        [bpe.id_field(docs, id_col), T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())]
    )
    arrow = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, bpe.ROWS_AT_ONCE):
                part = batch.slice(at, bpe.ROWS_AT_ONCE)
                for key, text in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                    words = (text or "").encode().split()
                    number: dict[bytes, int] = {}
                    runs = runs_of(np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64), least)
                    yield key.as_py(), [dict(zip(run.names, r, strict=True)) for r in runs], collapsed(words, runs).decode()

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(
        lambda batches: bpe.gathered(rows(batches), arrow, lambda row: len(row[2]) + 24 * len(row[1])), schema
    )
