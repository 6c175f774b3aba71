"""Spelling variants: words that differ from a more frequent one by a single character.

All words are entered in two tries, one read forwards and one backwards, and
every trie node gets a number. A pair of numbers, one for the characters before
a place and one for those after it, then stands for a word with that place left
open. Words that share a pair over a skipped character differ in that character.
A word whose two parts meet without a gap is the same word with the character
missing. Joining on such pairs finds exact neighbours, and a group on one pair
is never larger than the alphabet.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm import bpe
from panelkit.runtime import materialize

#: Runs of Latin letters, with the usual accents.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Words gathered before they are handed back to Spark.
WORDS_AT_ONCE = 50_000
LEAST_CHARS = 5
LEAST_COUNT = 3
#: A form must be at least this many times as frequent as its variant.
FORM_RATIO = 2
#: Words are dealt out by their first characters, so nodes below this depth lie in one task.
HEAD_CHARS = 4
PARTITION_BITS = 33


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in the whole texts, A to Z in lower case."""
    key = bpe.id_field(docs, id_col)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words = [], []
            for at in range(batch.num_rows):
                text = batch.column(1)[at].as_py() or ""
                found = LETTERS.findall(text.encode().lower().decode())  # bytes know only A to Z
                rows += [at] * len(found)
                words += found
                if len(words) >= WORDS_AT_ONCE or at == batch.num_rows - 1:
                    yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int32())), pa.array(words, pa.string())], names=["doc_id", "word"])
                    rows, words = [], []

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(runs, T.StructType([key, T.StructField("word", T.StringType())]))


def frequent_words(words: DataFrame) -> DataFrame:
    """``word`` and its count ``n``, for words long and frequent enough to judge. NULL is no word."""
    long_enough = words.where(F.length("word") >= LEAST_CHARS)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _with_nodes(words: DataFrame, column: str, backwards: bool) -> DataFrame:
    """Add the numbers of the trie nodes that each word passes, from the root on.

    Sorted words pass the trie from left to right: a word shares the nodes of
    its common beginning with the word before it, and the others are new. Nodes
    near the root may lie in several tasks and are numbered by their characters.
    """
    at = words.columns.index("word")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_node = TaskContext.get().partitionId() << PARTITION_BITS
        before, nodes = "", [-1]
        for batch in batches:
            values, offsets = [], [0]
            for word in batch.column(at).to_pylist():
                word = word[::-1] if backwards else word
                shared = 0
                while shared < min(len(before), len(word)) and before[shared] == word[shared]:
                    shared += 1
                del nodes[shared + 1 :]
                for depth in range(shared + 1, len(word) + 1):
                    if depth < HEAD_CHARS:
                        nodes.append(nodes[-1] * 0x110000 - ord(word[depth - 1]))
                    else:
                        nodes.append(next_node)
                        next_node += 1
                before = word
                values += nodes
                offsets.append(len(values))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, column])

    key = F.reverse("word") if backwards else F.col("word")
    return (
        words.repartition(F.substring(key, 1, HEAD_CHARS))
        .sortWithinPartitions(key)
        .mapInArrow(number, T.StructType([*words.schema.fields, T.StructField(column, T.ArrayType(T.LongType()))]))
    )


def node_pairs(words: DataFrame) -> DataFrame:
    """The pairs ``before`` and ``after`` of each word, with what they leave out.

    ``skipped`` is true where they leave out one character. Leaving out either of
    two equal neighbours gives the same shorter word, so only the first counts
    as missing (``shortens``).
    """
    heads = _with_nodes(words, "heads", backwards=False)
    tails = _with_nodes(heads, "tails", backwards=True)
    n = F.length("word")
    places = F.sequence(F.lit(0), n)

    def pair(i: Column) -> Column:
        again = (i > 0) & (F.substr("word", i, F.lit(1)) == F.substr("word", i + 1, F.lit(1)))
        whole = F.struct(F.get("heads", i).alias("before"), F.get("tails", n - i).alias("after"), F.lit(False).alias("skipped"), F.lit(False).alias("shortens"))
        open_ = F.struct(F.get("heads", i).alias("before"), F.get("tails", n - i - 1).alias("after"), F.lit(True).alias("skipped"), (~again).alias("shortens"))
        return F.when(i < n, F.array(whole, open_)).otherwise(F.array(whole))

    return tails.select("word", "n", F.inline(F.flatten(F.transform(places, pair))))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with neighbours their number ``n_near``, and the most frequent one as ``best`` (``n``, ``word``).

    ``words`` has different words and their counts. A neighbour differs by one
    inserted, deleted or replaced character. Ties go to the least word by code
    point.
    """
    entry = F.struct((-F.col("n")).alias("minus_n"), "word", "skipped", "shortens")
    groups = node_pairs(words).groupBy("before", "after").agg(F.array_sort(F.collect_list(entry)).alias("all")).where("size(all) > 1")

    def near(own: Column, other: Column) -> Column:
        """Both leave out a character, or one does and the other is the rest."""
        return (own["word"] != other["word"]) & ((own["skipped"] & other["skipped"]) | own["shortens"] & ~other["skipped"] | ~own["skipped"] & other["shortens"])

    found = F.transform(
        "all",
        lambda own: F.transform(
            F.array(F.filter("all", lambda other: near(own, other))),
            lambda others: F.struct(own["word"].alias("word"), F.size(others).alias("near"), F.get(others, F.lit(0)).alias("first")),
        )[0],
    )
    return (
        groups.select(F.inline(found))
        .where("near > 0")
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min(F.struct("first.minus_n", "first.word")).alias("least"))
        .select("word", "n_near", F.struct((-F.col("least.minus_n")).alias("n"), F.col("least.word").alias("word")).alias("best"))
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following forms.

    Counts at least double from a word to its form, so there are no circles.
    Each round doubles the number of steps that every word has gone.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        further = materialize(further, "forms")
        if not further.agg(F.count_if("moved")).first()[0]:
            return steps
        steps = further.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Every frequent word with its more frequent ``form``, if it has one, and the ``root`` that forms lead to.

    ``words`` has one row for each occurrence of a ``word``. ``n`` counts them,
    ``n_near`` the words one character away, and ``form_n`` the form's
    occurrences. No occurrences give no rows.
    """
    counted = materialize(frequent_words(words), "word-counts")
    best = F.col("best.n") >= FORM_RATIO * F.col("n")
    judged = materialize(
        counted.join(near_words(counted), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(best, F.col("best.word")).alias("form"),
            F.when(best, F.col("best.n")).alias("form_n"),
        ),
        "near-words",
    )
    return judged.join(roots(judged.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
