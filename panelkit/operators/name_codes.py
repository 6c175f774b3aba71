"""Codes for municipality names that come without one, despite typing errors.

Two names within two typing errors become equal if up to two characters are left
out of each. What remains therefore serves as join key: only names that share
such a rest are compared, and none within the limit is missed. Common beginnings
and endings do not bring names together, so the work grows with their number.

A very long name has too many rests. It shares one of three equal parts with any
name within two errors, moved by two places at most, and is found by these.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

MOST_ERRORS = 2
PARTS = MOST_ERRORS + 1
#: Known names with more characters are found by their parts.
LONG_NAME = 100
BASE = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(pow(int(BASE), -1, 2**64))


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    """Names without accents, in lower case, with single spaces."""

    def fold(name: str | None) -> str | None:
        if name is None:
            return None
        marks = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
        return re.sub(r"\s+", " ", "".join(marks).lower()).strip()

    return names.map(fold)


# Spark may move a deterministic function before the step that makes the names distinct, and call it for every report.
folded = folded.asNondeterministic()


def _part_start(length: Column, part: Column) -> Column:
    return F.floor(length * part / PARTS).cast("int")


def _known_parts(name: Column) -> Column:
    """The three parts of a known name, each with its number and the name's length."""
    n = F.length(name)

    def part(i: Column) -> Column:
        start = _part_start(n, i)
        return F.struct(n.alias("length"), i.alias("part"), F.substr(name, start + 1, _part_start(n, i + 1) - start).alias("text"))

    return F.transform(F.array(*[F.lit(i) for i in range(PARTS)]), part)


def _searched_parts(name: Column) -> Column:
    """Every stretch of a name that may be a part of a known name of nearly its length."""
    n = F.length(name)

    def of_length(length: Column) -> Column:
        def of_part(i: Column) -> Column:
            start, size = _part_start(length, i), _part_start(length, i + 1) - _part_start(length, i)
            moved = F.filter(
                F.transform(F.array(*[F.lit(m) for m in range(-MOST_ERRORS, MOST_ERRORS + 1)]), lambda m: start + m),
                lambda at: (at >= 0) & (at + size <= n),
            )
            return F.transform(moved, lambda at: F.struct(length.alias("length"), i.alias("part"), F.substr(name, at + 1, size).alias("text")))

        return F.flatten(F.transform(F.array(*[F.lit(i) for i in range(PARTS)]), of_part))

    lengths = F.sequence(F.greatest(n - MOST_ERRORS, F.lit(0)), n + MOST_ERRORS)
    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


@F.pandas_udf(ArrayType(LongType()))
def _rests(names: pd.Series) -> pd.Series:
    """Keys for what remains of each name without up to two of its characters; none for very long names."""

    def keys(name: str) -> np.ndarray:
        if len(name) > LONG_NAME + MOST_ERRORS:
            return np.array([], dtype=np.int64)
        # A text's key is the sum of its characters times powers of BASE, so leaving one out shifts
        # those behind it by one power. The two zeros stand for leaving out nothing.
        letters = np.frombuffer((name + "\0" * MOST_ERRORS).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), (letters * BASE ** np.arange(len(letters), dtype=np.uint64)).cumsum()])
        i, j = np.triu_indices(len(letters), 1)
        return np.unique(sums[i] + (sums[j] - sums[i + 1]) * SHIFT + (sums[-1] - sums[j + 1]) * SHIFT * SHIFT).view(np.int64)

    return names.map(keys)


def _part_keys(parts: Column) -> Column:
    return F.transform(parts, lambda p: F.xxhash64(p["length"], p["part"], p["text"]))


def _distinct(names: DataFrame) -> DataFrame:
    """Distinct rows, dealt out evenly to the tasks."""
    return names.distinct().repartition(names.sparkSession.sparkContext.defaultParallelism)


def candidates(searched: DataFrame, known: DataFrame) -> DataFrame:
    """Each (``estado``, ``name``) with the ``known`` names of its state that may be within two errors."""
    name, other, none = F.col("name"), F.col("known"), F.array().cast("array<bigint>")
    n = F.length(name)
    name_keys = F.concat(
        _rests(name),
        F.when(n > LONG_NAME - MOST_ERRORS, _part_keys(_searched_parts(name))).otherwise(none),
    )
    known_keys = F.when(F.length(other) <= LONG_NAME, _rests(other)).otherwise(_part_keys(_known_parts(other)))
    # Names travel as hashes. Two with the same hash are both found again, and compared like any others.
    searched = searched.withColumn("name_id", F.xxhash64("estado", "name"))
    known = known.withColumn("known_id", F.xxhash64("estado", "known"))
    pairs = (
        searched.select("estado", "name_id", F.explode(name_keys).alias("key"))
        # Spark takes the keys for as few as the names, and would send them all to every task.
        .join(known.select("estado", "known_id", F.explode(known_keys).alias("key")).hint("merge"), ["estado", "key"])
        .select("estado", "name_id", "known_id")
        .distinct()
    )
    return pairs.join(searched, ["estado", "name_id"]).join(known, ["estado", "known_id"]).select("estado", "name", "known")


def code_by_name(names: DataFrame, known: DataFrame) -> DataFrame:
    """The code of each (``estado``, ``municipio``) of ``names``, and how many errors its nearest known name is away.

    Only names of the same state are candidates. ``distancia`` is NULL without a
    known name within two errors; ``codmun`` also where several codes are
    equally near.
    """
    listed = _distinct(names.where("municipio IS NOT NULL").select("estado", "municipio")).withColumn("name", folded("municipio"))
    codes = (
        _distinct(known.where("estado IS NOT NULL AND municipio IS NOT NULL AND codmun IS NOT NULL").select("estado", "municipio", "codmun"))
        .select("estado", folded("municipio").alias("known"), "codmun")
        .distinct()
    )
    near = (
        candidates(_distinct(listed.select("estado", "name")), _distinct(codes.select("estado", "known")))
        .withColumn("distancia", F.levenshtein("name", "known", MOST_ERRORS))
        .where("distancia >= 0")
    )
    nearest = (
        near.join(codes, ["estado", "known"])
        .groupBy("estado", "name", "distancia")
        .agg(F.min("codmun").alias("low"), F.max("codmun").alias("high"))
        .groupBy("estado", "name")
        .agg(F.min(F.struct("distancia", "low", "high")).alias("best"))
    )
    return listed.join(nearest, ["estado", "name"], "left").select(
        "estado", "municipio", F.when(F.col("best.low") == F.col("best.high"), F.col("best.low")).alias("codmun"), F.col("best.distancia").alias("distancia")
    )
