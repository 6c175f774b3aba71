"""Toxicity by multiple-instance learning: sentence scores learnt from document labels.

A document counts as toxic if any of its sentences is. Each sentence with a
weighted word gets a probability from its words, a document's is their noisy-or,
and the word weights are fitted so that documents match their labels. The
sentence scores then show where a document offends, although no sentence was
ever labelled.

A long text holds many sentences with a faint trait. Of those below the
threshold only the strongest counts, so that length alone makes no text toxic.

Some documents are labelled toxic without a telling word. One background
probability for each document, whatever its length, accounts for them while
fitting. It tells no document from another, so it is no part of a score, and
sentences without a weighted word add nothing.

The model is fitted on a bounded sample of labelled documents. Scoring reads
every document where it lies, without a shuffle.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from panelkit.llm import bpe

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCS = 6_000
#: Training documents that must hold a trait before it can have a weight, and by how many standard
#: deviations those labelled toxic must exceed their usual share.
MIN_TRAIT_DOCS = 5
MIN_DEVIATIONS = 6.5
#: Lengths of the word beginnings that count as traits.
STEM_CHARS = (4, 5, 6, 7)
STEPS = 200
RATE = 0.1
#: Pull towards weights of zero.
DECAY = 1e-5
#: The logit from which a sentence's weights lift it, and that of the background before fitting.
#: A sentence's score is what its weights add to this, so that faint traits do not add up over a long text.
BIAS = -5.0
#: Words whose weight a worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 200_000
THRESHOLD = 0.3

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"\w+")


def sentences(text: str | None) -> list[str]:
    return [s for s in SENTENCE_END.split(text or "") if s.strip()]


def traits(word: str) -> list[str]:
    """The word and its beginnings, so that inflected forms share what is learnt."""
    return [f"{word}$", *(word[:n] for n in STEM_CHARS if len(word) >= n)]


class ToxicityModel:
    """Weights of word traits."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.of_word: dict[str, float] = {}

    def of_sentence(self, sentence: str) -> float:
        words, known = set(WORD.findall(sentence.lower())), self.of_word
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in words.difference(known):
            known[word] = sum(self.weights.get(t, 0.0) for t in traits(word))
        lift = min(50.0, math.fsum(map(known.__getitem__, words)))
        return 1 - (1 + math.exp(BIAS)) / (1 + math.exp(BIAS + lift)) if lift > 0 else 0.0

    def of_document(self, text: str | None) -> tuple[float, list[tuple[int, float, str]]]:
        """The noisy-or of the offending sentences and the strongest other one; and the former with their numbers."""
        clean, faint, found = 1.0, 0.0, []
        for i, sentence in enumerate(sentences(text)):
            score = self.of_sentence(sentence)
            if score >= THRESHOLD:
                clean *= 1 - score
                found.append((i, score, sentence.strip()))
            else:
                faint = max(faint, score)
        return 1 - clean * (1 - faint), found


def _telling(number: dict[str, int], docs: Counter, toxic_docs: Counter, share: float) -> list[str]:
    """Traits found in toxic documents far more often than chance would have it.

    A trait's documents are counted word by word, so one that holds two of its
    words counts twice.
    """
    held, toxic = Counter(), Counter()
    for word, i in number.items():
        for t in traits(word):
            held[t] += docs[i]
            toxic[t] += toxic_docs[i]
    spread = max(1e-9, share * (1 - share))
    return [t for t, n in held.items() if n >= MIN_TRAIT_DOCS and toxic[t] - n * share >= MIN_DEVIATIONS * math.sqrt(n * spread)]


def fit(examples: Iterable[tuple[str | None, int]]) -> ToxicityModel:
    """Fit the model to (text, label) pairs; unless both labels occur, no word gets a weight."""
    labels, docs, toxic_docs, sentence_docs, at, word = [], Counter(), Counter(), array("i"), array("i"), array("i")
    number: dict[str, int] = {}
    for text, label in examples:
        seen = set()
        for sentence in sentences(text) or [""]:
            words = {number.setdefault(w, len(number)) for w in WORD.findall(sentence.lower())}
            at.extend([len(sentence_docs)] * len(words))
            word.extend(words)
            seen |= words
            sentence_docs.append(len(labels))
        docs.update(seen)
        if label:
            toxic_docs.update(seen)
        labels.append(label)
    trait = {t: i for i, t in enumerate(_telling(number, docs, toxic_docs, sum(labels) / max(1, len(labels))))}
    links = [(i, trait[t]) for w, i in number.items() for t in traits(w) if t in trait]
    owner, part = np.array(links, dtype=np.int64).reshape(-1, 2).T
    at, word, doc_of = (np.frombuffer(x, dtype=np.int32) if x else np.empty(0, np.int32) for x in (at, word, sentence_docs))
    telling = np.bincount(owner, minlength=len(number))[word] > 0  # the other words weigh nothing
    at, word = at[telling], word[telling]
    holders, at = np.unique(at, return_inverse=True)  # sentences without a telling word add nothing
    doc_of = doc_of[holders]
    positive = np.array(labels, dtype=bool)
    theta = np.zeros(len(trait) + 1)
    theta[-1] = BIAS  # the background of a document
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1 if len(set(labels)) == 2 else 1):
        of_word = np.bincount(owner, theta[part], len(number))
        lift = np.bincount(at, of_word[word], len(doc_of))
        p = np.where(lift >= 0, 1 / (1 + np.exp(-np.clip(BIAS + lift, -20, 20))), 0.0)  # the slope of a sentence's log
        background = 1 / (1 + np.exp(-np.clip(theta[-1], -20, 20)))
        clean = (1 - background) * np.exp(np.bincount(doc_of, np.log1p(-p) + np.where(lift >= 0, np.log1p(np.exp(BIAS)), 0.0), len(labels)))
        pull = np.where(positive, -clean / np.maximum(1 - clean, 1e-9), 1.0)  # of each document on its sentences
        slope = pull[doc_of] * p / len(labels)
        by_word = np.bincount(word, slope[at], len(number))
        gradient = np.append(np.bincount(part, by_word[owner], len(trait)) + DECAY * theta[:-1], background * pull.mean())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel({t: float(theta[i]) for t, i in trait.items() if theta[i]})


def fit_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on ``labels`` (``doc_id``, ``toxic``), at most ``TRAINING_DOCS`` of them, chosen by hash."""
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    chosen = F.broadcast(chosen.select("doc_id", "toxic"))  # two numbers for each training document
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))  # the documents may have labels too
    rows = texts.join(chosen, "doc_id").select("text", "toxic").collect()
    return fit(sorted(((r["text"], r["toxic"]) for r in rows), key=lambda r: (r[0] or "", r[1])))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and the offending sentences of every document.

    A NULL or empty text has no sentence and scores 0. Repeated rows score alike.
    """
    schema = T.StructType([
        bpe.id_field(docs, id_col),
        T.StructField("score", T.DoubleType()),
        T.StructField("offending", T.ArrayType(T.StructType([
            T.StructField("sentence", T.IntegerType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("text", T.StringType()),
        ]))),
    ])
    arrow = to_arrow_schema(schema)
    names = [f.name for f in schema["offending"].dataType.elementType]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, bpe.ROWS_AT_ONCE):
                part = batch.slice(at, bpe.ROWS_AT_ONCE)
                for key, text in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                    toxic, found = model.of_document(text)
                    yield key.as_py(), toxic, [dict(zip(names, f, strict=True)) for f in found]

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(
        lambda batches: bpe.gathered(rows(batches), arrow, lambda row: sum(len(f["text"]) for f in row[2])), schema
    )


def keep_civil(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents that score below the threshold, with all their columns.

    NULL and empty texts have no sentence and are kept. Repeated rows are judged alike.
    """
    at = docs.columns.index(text_col)

    def civil(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, bpe.ROWS_AT_ONCE):
                part = batch.slice(start, bpe.ROWS_AT_ONCE)
                yield part.filter(pa.array([model.of_document(t)[0] < THRESHOLD for t in part.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(civil, docs.schema)


def held_out(doc_id):
    """Whether a document is kept from training: a quarter of all ids, by checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark, folder: str) -> DataFrame:
    """The toxicity of every document, from a model that never saw the held-out quarter."""
    folder = folder.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_on(docs, labels.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
