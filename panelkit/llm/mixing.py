"""Mixing the sources of a corpus to target weights.

The words of each source are laid end to end, in the order of its documents,
and cut into blocks of equal length. The mix is a row of slots, each for one
block, in output shards of equal size. Every shard draws how many of its slots
each source gets: a multinomial draw from what is left of the sources' shares,
so that their totals are met exactly. A source's slots are numbered through all
shards, and a pseudorandom permutation of its block numbers says which block
fills which slot. No block is taken twice before all of them were taken once.

The draws follow a tree that halves the shards, with a seed for each branch.
Any task can thus work out its own shard, and a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.exprs import text_or_empty, words_of
from panelkit.runtime import materialize

#: Words in a block. Short blocks let small sources come near their targets.
BLOCK_WORDS = 64
#: Slots in an output shard.
SHARD_SLOTS = 1 << 14
#: Size of the mix against all words, and how often a source may be repeated.
SHARE = 1.5
MOST_REPEATS = 2.0
#: numpy draws only from fewer slots than this; halves of more get equal shares, which chance would hardly change.
DRAWN_BELOW = 10**9
PARTITION_BITS = 33


@dataclass(frozen=True)
class Source:
    name: str | None
    size: int
    first: int  # place of its first word when all sources are laid end to end
    target: float
    blocks: int
    slots: int


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MOST_REPEATS) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; what exceeds that is shared anew."""
    result, left, open_ = [0.0] * len(sizes), float(total), {i for i, size in enumerate(sizes) if size}
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] >= most * sizes[i] * weight}
        for i in full or open_:
            result[i] = most * sizes[i] if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(result[i] for i in full)
        open_ -= full
    return result


def placed_words(docs: DataFrame, id_col: str, text_col: str, source_col: str, with_text: bool) -> DataFrame:
    """Each document's word count ``size`` and the place ``start`` of its first word, all sources laid end to end.

    Sources follow each other by code point, NULL last, and their documents by
    id. The rows are dealt out in ranges, and each task only adds up its own.
    """
    text = text_or_empty(docs[text_col])
    rows = docs.select(
        docs[id_col].alias("doc_id"), docs[source_col].alias("source"), F.size(words_of(text)).cast("long").alias("size"),
        F.xxhash64(text).alias("tie"), *([text.alias("text")] if with_text else []),
    )
    size_at = rows.columns.index("size")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, row = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = batch.column(size_at).to_numpy()
            ends = total + sizes.cumsum()
            numbers = (part << PARTITION_BITS) + np.arange(row, row + len(sizes))
            total, row = int(ends[-1]) if len(ends) else total, row + len(sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ends - sizes), pa.array(numbers)], names=[*batch.schema.names, "start", "row"]
            )

    order = [F.asc_nulls_last("source"), F.asc_nulls_first("doc_id"), "tie"]
    fields = [*rows.schema.fields, T.StructField("start", T.LongType()), T.StructField("row", T.LongType())]
    table = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(add_up, T.StructType(fields)), "placed-words")
    part = F.shiftright("row", PARTITION_BITS)
    sums = sorted(table.groupBy(part.alias("part")).agg(F.sum("size").alias("size")).collect())  # one row a partition
    bases = [0, *accumulate(s["size"] for s in sums)]
    spark = docs.sparkSession
    before = spark.createDataFrame([(s["part"], base) for s, base in zip(sums, bases)], "part long, base long")
    return table.join(F.broadcast(before), part == before["part"]).withColumn("start", F.col("start") + F.col("base")).drop("part", "base", "tie")


def plan(placed: DataFrame, weights: Callable[[list[str | None]], Sequence[float]], share: float, most: float, block_words: int) -> list[Source]:
    """What each source gives to the mix. There is one entry for each source of the corpus."""
    found = placed.groupBy("source").agg(F.sum("size").alias("size"), F.min("start").alias("first")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in found]
    result = []
    for row, target in zip(found, targets(sizes, weights([r["source"] for r in found]), share * sum(sizes), most), strict=True):
        blocks = -(-row["size"] // block_words)
        slots = min(round(blocks * target / row["size"]), int(most * blocks)) if blocks else 0
        result.append(Source(row["source"], row["size"], row["first"], target, blocks, slots))
    return result


def _drawn(rng: np.random.Generator, left: np.ndarray, wanted: int) -> np.ndarray:
    """How many of ``wanted`` slots go to each source, drawn from the slots that it has left."""
    total = int(left.sum())
    sure = np.zeros_like(left)
    if total >= DRAWN_BELOW:
        sure = np.array([n * wanted // total for n in left.tolist()], dtype=np.int64)
        total = min(total - int(sure.sum()), DRAWN_BELOW - 1)
        left = np.minimum(left - sure, total // len(left))
    return sure + rng.multivariate_hypergeometric(left, wanted - int(sure.sum()), method="marginals")


def shard_draw(slots: Sequence[int], shard: int, shards: int, shard_slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many slots of a shard each source gets, and how many it got in all earlier shards."""
    counts, before = np.array(slots, dtype=np.int64), np.zeros(len(slots), dtype=np.int64)
    first, last = 0, shards
    while last - first > 1:
        middle = (first + last) // 2
        half = _drawn(np.random.default_rng([seed, first, last]), counts, (middle - first) * shard_slots)
        if shard < middle:
            counts, last = half, middle
        else:
            counts, before, first = counts - half, before + half, middle
    return counts, before


def permuted(numbers: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size`` - 1, applied to ``numbers``; ``keys`` choose it.

    Rounds of mixing one half of a number's bits into the other are a
    permutation of all numbers of that many bits. Those that leave the range go
    through it again until they are back.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), numbers.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> np.uint64(half), out[outside] & mask
        for turn in range(4):
            mixed = (right + keys[outside] + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[outside] = (left << np.uint64(half)) | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def drawn_slots(spark: SparkSession, sources: Sequence[Source], seed: int = 1, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """``shard``, ``slot`` in it, the number of the ``source`` and its ``block``, for every slot of the mix."""
    slots, total = [s.slots for s in sources], sum(s.slots for s in sources)
    shards = -(-total // shard_slots)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (i for batch in batches for i in batch.column(0).to_pylist()):
            counts, before = shard_draw(slots, shard, shards, shard_slots, seed)
            blocks = []
            for i, (n, start) in enumerate(zip(counts.tolist(), before.tolist(), strict=True)):
                if n:
                    turn, place = np.divmod(np.arange(start, start + n), sources[i].blocks)
                    keys = (turn.astype(np.uint64) * np.uint64(len(slots)) + np.uint64(i + 1)) * np.uint64(0xD1342543DE82EF95) + np.uint64(seed)
                    blocks.append(permuted(place, sources[i].blocks, keys))
            order = np.random.default_rng([seed, shard]).permutation(int(counts.sum()))
            yield pa.record_batch(
                [
                    pa.array(np.full(len(order), shard)),
                    pa.array(order),
                    pa.array(np.repeat(np.arange(len(slots)), counts)),
                    pa.array(np.concatenate(blocks)),
                ],
                names=["shard", "slot", "source_no", "block"],
            )

    return spark.range(0, shards, 1, max(1, min(shards, 10_000))).mapInArrow(fill, "shard long, slot long, source_no long, block long")


def block_pieces(placed: DataFrame, sources: Sequence[Source], block_words: int) -> DataFrame:
    """The documents cut at block ends: ``source_no``, ``block``, ``from`` (word in the document) and ``words``.

    A document without words has one piece without a block.
    """
    known = placed.sparkSession.createDataFrame([(i, s.name, s.first) for i, s in enumerate(sources)], "source_no long, name string, first long")
    at = F.col("start") - F.col("first")
    end = at + F.col("size")
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(at / block_words), F.floor((end - 1) / block_words)))
    begins, stops = F.greatest(F.col("block") * block_words, at), F.least((F.col("block") + 1) * block_words, end)
    return (
        placed.join(F.broadcast(known), placed["source"].eqNullSafe(known["name"]))  # one row a source
        .withColumn("block", F.explode_outer(blocks))
        .withColumns({"from": begins - at, "words": stops - begins})
        .drop("name", "first", "start")
    )


def _parts(
    docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], share: float, most: float, block_words: int,
    seed: int, id_col: str, text_col: str, source_col: str, with_text: bool,
) -> tuple[list[Source], DataFrame, DataFrame]:
    def of_names(names: list[str | None]) -> list[float]:
        return [weights[n] if isinstance(weights, Mapping) else weights[i % len(weights)] for i, n in enumerate(names)]

    placed = placed_words(docs, id_col, text_col, source_col, with_text)
    sources = plan(placed, of_names, share, most, block_words)
    return sources, block_pieces(placed, sources, block_words), drawn_slots(docs.sparkSession, sources, seed)


def mixed_blocks(
    docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], share: float = SHARE, most: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS, seed: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The mix itself: ``shard``, ``slot``, ``source`` and the ``text`` of one block.

    ``weights`` are given by source, or as a list that is dealt to the sources in
    order, again and again. Words of a block are joined by spaces.
    """
    sources, pieces, slots = _parts(docs, weights, share, most, block_words, seed, id_col, text_col, source_col, True)
    words = F.array_join(F.slice(words_of(F.col("text")), (F.col("from") + 1).cast("int"), F.col("words").cast("int")), " ")
    texts = (
        pieces.where("words > 0")
        .select("source_no", "source", "block", F.struct("row", words.alias("text")).alias("piece"))
        .groupBy("source_no", "source", "block")
        .agg(F.array_join(F.array_sort(F.collect_list("piece"))["text"], " ").alias("text"))  # at most a block's words
    )
    return slots.join(texts.hint("merge"), ["source_no", "block"]).select("shard", "slot", "source", "text")


def words_taken(
    docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], share: float = SHARE, most: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS, seed: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How many words the mix takes of each document, repeats counted, beside its source's size and target.

    A NULL text has no words. NULL is a source of its own. Repeated rows are
    returned once each. An empty table gives no rows.
    """
    sources, pieces, slots = _parts(docs, weights, share, most, block_words, seed, id_col, text_col, source_col, False)
    uses = slots.groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    taken = (
        pieces.join(uses.hint("merge"), ["source_no", "block"], "left")  # both sides grow with the corpus
        .groupBy("row", "doc_id", "size", "source_no")
        .agg(F.coalesce(F.sum(F.col("words") * F.col("uses")), F.lit(0)).alias("taken"))
    )
    known = docs.sparkSession.createDataFrame([(i, s.size, s.target) for i, s in enumerate(sources)], "source_no long, source_size long, target double")
    return taken.join(F.broadcast(known), "source_no").select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(spark, folder: str) -> DataFrame:
    """What a mix of all documents takes of each, with sources weighing 5, 2 and 1 in turn."""
    return words_taken(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), [5, 2, 1])
