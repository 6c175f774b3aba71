"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A sketch holds every hash below one bound that all documents share, so its size
follows the document's, and the sketches of a short and a very long document
still hold the same hashes for the passages they share. The part of a sketch
found in another estimates how much of its document the other contains.
Sketches of parts merge into that of the whole. The estimate is only as fine as
the sketch: a document of ten shingles keeps two or three hashes, and one of
very few words may keep none.

All work is done by built-in functions. The one shuffle, which brings each
document next to its successor, deals out ranges of ids of about equal size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.exprs import ascii_lower, let, text_or_empty, words_of

SHINGLE_WORDS = 5
#: Shingle hashes up to this bound are kept: one in four.
BOUND = (2**63 - 1) // 4
#: Ranges of ids for each shuffle partition, so that partitions even out.
RANGES_PER_PARTITION = 4


def sketch(text: Column) -> Column:
    """All different shingle hashes up to the bound, in order.

    A to Z count as a to z. A text of fewer than ``SHINGLE_WORDS`` words is one
    shingle, and one without words has no hashes.
    """

    def shingles(h: Column) -> Column:
        whole = F.when(F.size(h) > 0, F.array(F.shiftrightunsigned(F.xxhash64(h), 1))).otherwise(F.array().cast("array<bigint>"))
        runs = F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.lit(0))),
            lambda first, i: F.shiftrightunsigned(F.xxhash64(first, *[F.get(h, i + k) for k in range(1, SHINGLE_WORDS)]), 1),
        )
        return F.when(F.size(h) < SHINGLE_WORDS, whole).otherwise(runs)

    words = F.transform(words_of(ascii_lower(text_or_empty(text))), lambda w: F.xxhash64(w))
    return let(words, lambda h: F.sort_array(F.array_distinct(F.filter(shingles(h), lambda x: x <= BOUND))))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two documents taken together."""
    return F.sort_array(F.array_union(a, b))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the first sketch's shingles that the second document holds, 0 to 1.

    Equal sketches contain each other, also two without hashes. Otherwise a
    sketch without hashes shows no sign of likeness, and the result is 0.
    """
    share = F.size(F.array_intersect(a, b)) / F.nullif(F.size(a), F.lit(0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(share, F.lit(0.0)))


def written(s: Column) -> Column:
    """A sketch as text: its hashes as hexadecimal numbers."""
    return F.array_join(F.transform(s, lambda h: F.lower(F.hex(h))), " ")


def beside_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``sketch`` of each document with those of the next, ids descending.

    The last document is followed by the first. Rows without an id come last,
    and rows with equal ids are ordered by text. The rows are dealt out in
    ranges of ids. The first document of each range is also sent to the range
    before it, so no range waits for another.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = RANGES_PER_PARTITION * partitions
    key = docs[id_col].cast("long")
    cuts, highest = docs.agg(F.percentile_approx(key, [i / n for i in range(1, n)], 20 * n), F.max(key)).first()
    tops = sorted({*(cuts or []), *([] if highest is None else [highest])})  # the highest id of each range
    edges = F.split(F.lit(",".join(map(str, tops)) or "0"), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(tops).bit_length()))] or [F.lit(1)])

    def below(at: Column, step: Column) -> Column:
        return F.when(F.get(edges, at + step - 1) < F.col("doc_id"), at + step).otherwise(at)

    placed = docs.select(key.alias("doc_id"), text_or_empty(docs[text_col]).alias("text")).withColumn(
        "range", F.aggregate(steps, F.lit(0), below)
    )
    is_top = F.get(edges, F.col("range")) == F.col("doc_id")
    is_first = F.col("range") == len(tops) - 1
    here = F.struct(F.col("range"), F.lit(0).alias("guest"))
    ahead = F.struct(F.when(is_first, 0).otherwise(F.col("range") + 1).alias("range"), F.when(is_first, 2).otherwise(1).alias("guest"))
    order = Window.partitionBy("range").orderBy((F.col("guest") == 2), F.desc_nulls_last("doc_id"), "text")
    return (
        placed.select("doc_id", "text", F.explode(F.when(is_top, F.array(here, ahead)).otherwise(F.array(here))).alias("to"))
        .select("doc_id", "text", "to.range", "to.guest")
        .repartition(partitions, "range")
        .withColumn("sketch", sketch(F.col("text")))
        .withColumn("next_text", F.lead("text").over(order))
        .withColumn("next_sketch", F.lead("sketch").over(order))
        .where("guest = 0")
        .drop("range", "guest")
    )


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints recognise an edited copy, and tell the next document apart.

    Each text is compared with itself after its last third was overwritten by
    the start of the next document. A NULL text counts as empty. Repeated rows
    are returned once each, and an empty table gives no rows.
    """
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text").cast("int") - third),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third),
    )
    return (
        beside_next(docs, id_col, text_col)
        .withColumn("edited", edited)
        .withColumn("edited_sketch", sketch(F.col("edited")))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            written(F.col("sketch")).alias("fingerprint"),
            written(F.col("edited_sketch")).alias("edited_fingerprint"),
            containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            F.when(F.col("next_sketch").isNull(), 0.0)
            .otherwise(containment(F.col("sketch"), F.col("next_sketch")))
            .alias("near_next"),
        )
    )


def fingerprint_report(spark, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return compare_with_edits(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
