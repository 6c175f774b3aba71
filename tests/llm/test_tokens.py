import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelkit.llm import bpe, packing, token_counts, token_files, word_bpe


@pytest.fixture(scope="module")
def expected(vocabulary, odd_texts):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    return [library.encode(t or "", add_special_tokens=False).ids for t in odd_texts]


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_encoder_matches_the_library(vocabulary):
    rng = random.Random(3)
    encoder = bpe.ByteBpe(vocabulary("byte_bpe_50k.json"))
    parts = ["a", "The", "it's", " ", "  ", "\n", "\t", "é", " ", "\x1c", "12", "...", "日本", "😀", "<|endoftext|>"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(10)))
        assert ids(encoder.encode(text)) == encoder.library.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_encoded(vocabulary):
    encoder = bpe.ByteBpe(vocabulary("byte_bpe_50k.json"))
    for text in ("a" + " " * 5_000_000 + "b", "\n" * 5_000_000, "x \t\n" * 50_000 + " \n" * 10_000):
        assert ids(encoder.encode(text)) == encoder.library.encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_back_every_document(make_docs, vocabulary, odd_texts, expected):
    rows = packing.pack(make_docs(odd_texts), vocabulary("byte_bpe_50k.json"), longest=64).collect()
    for i, want in enumerate(expected):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert [t for p in pieces for t in ids(p["ids"])] == [*want, 0]
        assert [p["start"] for p in pieces] == np.cumsum([0, *(p["length"] for p in pieces)])[:-1].tolist()
        assert all(p["length"] in (1, 2, 4, 8, 16, 32, 64) and p["doc_tokens"] == len(want) + 1 for p in pieces)
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    with pytest.raises(ValueError):
        packing.pack(make_docs(odd_texts), vocabulary("byte_bpe_50k.json"), longest=100)


def test_buckets_hold_equal_lengths(spark, make_docs, vocabulary, odd_texts, scratch):
    packing.write_buckets(packing.pack(make_docs(odd_texts), vocabulary("byte_bpe_50k.json")), f"{scratch}/buckets")
    assert spark.read.parquet(f"{scratch}/buckets").where("octet_length(ids) != 4 * length").count() == 0


def test_token_files_round_trip(spark, make_docs, vocabulary, odd_texts, expected, scratch):
    order = list(range(len(odd_texts)))
    random.Random(1).shuffle(order)
    token_files.write(make_docs([odd_texts[i] for i in order], ids=order), f"{scratch}/files", vocabulary("byte_bpe_50k.json"))
    rows = sorted(token_files.read(spark, f"{scratch}/files").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted(order)
    assert [ids(r["ids"]) for r in rows] == [[*want, 0] for want in expected]
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(w) + 1 for w in expected)])[:-1].tolist()


def test_token_files_of_no_documents(spark, make_docs, vocabulary, scratch):
    token_files.write(make_docs(["a"]).limit(0), f"{scratch}/none", vocabulary("byte_bpe_50k.json"))
    assert token_files.read(spark, f"{scratch}/none").count() == 0


def test_limits_match_plain_sums(make_docs, vocabulary, odd_texts, expected):
    lengths = [len(w) for w in expected]
    histogram = token_counts.length_histogram(token_counts.token_lengths(make_docs(odd_texts), vocabulary("byte_bpe_50k.json")))
    rows = {r["n_tokens"]: tuple(r)[1:] for r in token_counts.limits_table(histogram).collect()}
    assert rows == {
        n: (
            lengths.count(n),
            sum(m >= n for m in lengths),
            sum(m for m in lengths if m >= n),
            sum(min(m, n) for m in lengths),
            sum(m <= n for m in lengths) / len(lengths),
        )
        for n in set(lengths)
    }


@pytest.mark.parametrize("table_words", [200_000, 3])
def test_word_table_encodes_and_decodes_like_the_library(make_docs, vocabulary, odd_texts, monkeypatch, table_words):
    monkeypatch.setattr(word_bpe, "TABLE_WORDS", table_words)
    texts = [*odd_texts, "The end. the END, The end.", "a<|endoftext|>b <|ENDOFTEXT|> İstanbul é"]
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in word_bpe.encode_and_decode(make_docs(texts), path).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == " ".join(map(str, want)), repr(text)
        assert got[i]["n_tokens"] == len(want)
        assert got[i]["decoded"] == library.decode(want, skip_special_tokens=False)


def test_any_context_limit_has_an_answer(spark):
    histogram = spark.createDataFrame([(10, 2), (3000, 1), (5000, 3)], "n_tokens long, n_docs long")
    rows = {r["n_tokens"]: tuple(r)[1:] for r in token_counts.limits_table(histogram, [2048, 5000, 8192]).collect()}
    assert sorted(rows) == [10, 2048, 3000, 5000, 8192]
    assert rows[2048] == (0, 4, 18_000, 20 + 4 * 2048, 2 / 6)
    assert rows[5000] == (3, 3, 15_000, 18_020, 1) and rows[8192] == (0, 0, 0, 18_020, 1)
    assert token_counts.limits_table(histogram.limit(0), [2048]).count() == 0


def test_documents_and_tokens_within_each_limit(spark):
    histogram = spark.createDataFrame([(0, 4), (512, 2), (600, 1)], "n_tokens long, n_docs long")
    got = sorted(map(tuple, token_counts.fitting(histogram, [512, 1024, 100]).collect()))
    assert got == [(100, 4, 300, 1324), (512, 6, 1536, 88), (1024, 7, 1624, 0)]
    assert sorted(map(tuple, token_counts.fitting(histogram.limit(0), [512, 100]).collect())) == [(100, 0, 0, 0), (512, 0, 0, 0)]
