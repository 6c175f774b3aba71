import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with numbered ids, in several partitions, with columns that the operators must leave alone."""

    def make(texts, ids=None):
        rows = [(i, t, "kept", 1) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, row string, print int").repartition(3)

    return make


#: Texts made up for the tests: missing, empty, blank, odd white space, several scripts, repeats.
ODD_TEXTS = [
    None,
    "",
    "  \n\t ",
    "one",
    "A b\x0bC\fd\re  f",
    "Grüße aus Köln, 東京 und Zürich! 12345 😀 <b>&amp;</b>",
    "same line\nsame line\n\nother line\nsame line",
    "same line\nsame line\n\nother line\nsame line",
    " ".join(f"w{i % 9}" for i in range(60)),
    " ".join(f"word{i}" for i in range(400)),
    " ".join(f"word{i}" for i in range(399)) + " changed",
    "x" * 5000,
    "end of line \n next  ",
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
