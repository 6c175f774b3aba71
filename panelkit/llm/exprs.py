"""Column helpers shared by the text operators that run on built-in Spark functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII white space that separates words, besides the space itself.
OTHER_SPACES = "\t\n\v\f\r"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it any number of times in ``body``.

    A column used inside a lambda may be inlined by the optimizer and would
    then be computed again for every element. A lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def spaced(text: Column) -> Column:
    """The text with every ASCII white-space character turned into a space.

    Plain replacements and a split on one character take about half the time
    of a split on a character class.
    """
    for space in OTHER_SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def pieces_of(text: Column) -> Column:
    """The text cut at every ASCII white-space character: its words, and an empty piece for each further space."""
    return F.split(spaced(text), " ")


def words_of(text: Column) -> Column:
    """The words between ASCII white space, in order; an empty array for an empty text."""
    return F.array_remove(pieces_of(text), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def window_hashes(hashes: Column, width: int) -> Column:
    """One hash for each run of ``width`` neighbouring entries; empty when there are fewer.

    ``width`` is a power of two: hashes of neighbours are joined pairwise, so a
    run takes log2(width) steps instead of ``width``.
    """
    if width & (width - 1):
        raise ValueError(f"width must be a power of two, not {width}")

    def joined(parts: Column, step: int) -> Column:
        pairs = F.transform(parts, lambda h, i: F.xxhash64(h, F.get(parts, i + step)))
        return pairs if 2 * step == width else let(pairs, lambda p: joined(p, 2 * step))

    return F.slice(joined(hashes, 1), 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))


def first_free(names: Sequence[str], wanted: str) -> str:
    """``wanted``, or a longer name when a column is already called that."""
    taken = {n.lower() for n in names}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
