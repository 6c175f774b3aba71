"""Near-duplicate groups by SimHash, with an exact search over tiles of fingerprints.

Each document gets 64 bits by majority vote of its shingle hashes. Fingerprints
are compared as whole tiles, with numpy's exclusive-or and bit counts. A tile
holds fingerprints with the same population count in each quarter of their bits.
Two fingerprints within a radius differ by no more than it in these four counts
together, so most pairs of tiles, about nine in ten, are never compared.

Equal fingerprints are merged before the search. A tile returns a tree for each
group it finds, not the group's pairs. The number of comparisons still grows
with the square of the number of different fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from panelkit.llm import bpe
from panelkit.llm.components import star_components
from panelkit.llm.exprs import first_free
from panelkit.runtime import materialize

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints in a tile (a quarter of a megabyte).
TILE = 1 << 15
QUARTERS = 4
#: Base of the number that holds the four counts, so that near counts have near numbers.
COUNT_BASE = 64
#: Comparisons made at once, to stay within a core's cache.
AT_ONCE = 1 << 18
#: Shingle hashes whose bits are unpacked at once.
HASHES_AT_ONCE = 1 << 14


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint; 0 for a text without words.

    A to Z count as a to z. Words are separated by ASCII white space. A text of
    fewer than ``width`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[width - 1 :] if len(words) >= width else ends[-1:]
    starts = np.concatenate(([0], ends))[: len(last)]
    hashes = np.array(
        [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), (last - 1).tolist(), strict=True)], dtype="<u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, column: str, width: int = SHINGLE_WORDS, text_col: str = "text") -> DataFrame:
    """The documents with their fingerprint in a further column."""
    at = docs.columns.index(text_col)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, bpe.ROWS_AT_ONCE):
                part = batch.slice(start, bpe.ROWS_AT_ONCE)
                prints = pa.array([fingerprint(t, width) for t in part.column(at).to_pylist()], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, prints], names=[*part.schema.names, column])

    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, T.StructField(column, T.LongType())]))


def near_counts(radius: int) -> list[int]:
    """Differences between the counts of two tiles that may hold fingerprints within ``radius``, one for each pair."""
    steps = [d for d in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, d)) <= radius]
    return sorted({abs(sum(n * COUNT_BASE**i for i, n in enumerate(d))) for d in steps})


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Trees that connect all fingerprints linked at ``radius`` or fewer differing bits.

    ``prints`` has one column of different 64-bit numbers.
    """
    bits = 64 // QUARTERS
    counts = [
        F.bit_count(F.shiftrightunsigned("print", bits * i).bitwiseAND(F.lit((1 << bits) - 1))) * COUNT_BASE**i for i in range(QUARTERS)
    ]
    marked = prints.select(F.col(prints.columns[0]).alias("print")).withColumn("counts", sum(counts[1:], counts[0]))
    # At most 17 to the power of 4 rows, as a quarter has 0 to 16 ones.
    cuts = materialize(marked.groupBy("counts").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts")), "tile-cuts")
    tiles = (
        marked.join(F.broadcast(cuts), "counts")
        .groupBy("counts", F.pmod(F.xxhash64("print"), "parts").cast("int").alias("part"))
        .agg(F.collect_list("print").alias("prints"))
    )
    same = F.col("step") == 0
    others = F.when(same, F.col("part")).otherwise(F.col("parts") - 1)
    meetings = (
        tiles.withColumn("step", F.explode(F.lit(near_counts(radius))))
        .withColumn("at", F.col("counts") - F.col("step"))
        .join(F.broadcast(cuts.withColumnRenamed("counts", "at")), "at")
        .withColumn("at_part", F.explode(F.sequence(F.lit(0), others)))
        .groupBy("at", "at_part")
        .agg(F.collect_list(F.struct((same & (F.col("part") == F.col("at_part"))).alias("own"), "prints")).alias("tiles"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tiles in batch.column(0):
                own = [t.as_py() for t in tiles.values.field("own")].index(True)
                each = [np.asarray(t.values, dtype=np.int64) for t in tiles.values.field("prints")]
                mine = each.pop(own)
                near = np.concatenate(each) if each else np.empty(0, np.int64)
                for pair in ([mine], *([mine, near[i : i + TILE]] for i in range(0, len(near), TILE))):
                    node, root = tile_links(pair, radius)
                    yield pa.record_batch([pa.array(node), pa.array(root)], names=["a", "b"])

    return meetings.select("tiles").mapInArrow(compare, "a long, b long")


def tile_links(tiles: list[np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare one tile with itself or with another: (member, root) for each group of linked fingerprints."""
    a, b = (t.view(np.uint64) for t in (tiles[0], tiles[-1]))  # bits of signed numbers are counted without their sign
    shift = 0 if len(tiles) == 1 else len(a)
    prints = a if len(tiles) == 1 else np.concatenate((a, b))
    root = np.arange(len(prints))
    rows = max(1, AT_ONCE // max(1, len(b)))
    for at in range(0, len(a), rows):
        skip = 0 if shift else at
        i, j = np.nonzero(np.bitwise_count(a[at : at + rows, None] ^ b[None, skip:]) <= radius)
        _join(root, i + at, j + skip + shift)
    member = np.nonzero(root != np.arange(len(prints)))[0]
    return prints[member].view(np.int64), prints[root[member]].view(np.int64)


def _join(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the groups of each i and j; ``root`` always points straight to a group's first member."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def groups(prints: DataFrame, best: str, radius: int = RADIUS) -> DataFrame:
    """For each fingerprint the smallest ``best`` value of its group.

    ``prints`` has ``print`` and ``best``, one row for each different fingerprint.
    """
    stars = star_components(links(prints.select("print"), radius))
    rooted = prints.join(stars.withColumnRenamed("node", "print"), "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"), best
    )
    least = rooted.groupBy("root").agg(F.min(best).alias("least"))
    return rooted.select("print", "root").join(least, "root").select("print", "least")


def near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``, the smallest id of its group.

    Documents are linked when their fingerprints differ in ``radius`` bits or
    fewer, and a group is all that links reach. Texts without words share one
    fingerprint. NULL ids do not count as smallest; a group of only those has a
    NULL component. Repeated rows are returned once each.
    """
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    table = materialize(with_fingerprints(source, "print", width).drop("text"), "fingerprints")
    least = groups(table.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "doc_id", radius)
    return table.join(least, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id")
    )


def keep_one_of_each(
    docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with all but one of each near-duplicate group removed.

    The one with the smallest id stays; rows without an id come last, and of
    rows with equal ids one stays. All columns are returned.
    """
    row, bits = first_free(docs.columns, "row"), first_free(docs.columns, "print")
    table = materialize(with_fingerprints(docs, bits, width, text_col).withColumn(row, F.monotonically_increasing_id()), "fingerprints")
    rank = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    firsts = table.groupBy(F.col(bits).alias("print")).agg(F.min(rank).alias("first"))
    kept = groups(firsts, "first", radius).select(F.col("least.row").alias(row)).distinct()
    return table.join(kept, row, "left_semi").select(*docs.columns)


def simhash_groups(spark, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
