"""The mix of sources: shares, draws, permutations and the text of its blocks; all texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from panelkit.llm import mixing


def test_targets_share_what_full_sources_leave():
    assert mixing.targets([10, 10, 10], [1, 1, 1], 45) == pytest.approx([15, 15, 15])
    assert mixing.targets([10, 100, 0], [5, 2, 1], 165) == pytest.approx([20, 145, 0])
    assert mixing.targets([10, 20, 300], [50, 20, 1], 495) == pytest.approx([20, 40, 435])
    assert mixing.targets([5, 5], [1, 3], 20) == [10, 10]
    assert mixing.targets([0, 0], [1, 3], 0) == [0, 0] and mixing.targets([], [], 0) == []


def test_permutations_are_complete_and_differ():
    for size in (1, 2, 3, 17, 64, 1000):
        seen = set()
        for key in (1, 2, 3):
            out = mixing.permuted(np.arange(size), size, np.full(size, key, dtype=np.uint64))
            assert sorted(out.tolist()) == list(range(size))
            seen.add(tuple(out.tolist()))
        assert size < 17 or len(seen) == 3


@pytest.mark.parametrize("limit", [10**9, 10])
def test_shards_draw_each_sources_slots_exactly(monkeypatch, limit):
    monkeypatch.setattr(mixing, "DRAWN_BELOW", limit)  # the small one stands for more slots than numpy draws from
    slots, size = [70, 0, 25, 8], 10
    draws = [mixing.shard_draw(slots, shard, 11, size, seed=4) for shard in range(11)]
    counts = np.array([c for c, _ in draws])
    assert counts.sum(axis=0).tolist() == slots and (counts >= 0).all()
    assert counts.sum(axis=1).tolist() == [10] * 10 + [3]
    assert all((before == counts[:i].sum(axis=0)).all() for i, (_, before) in enumerate(draws))


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(8), []
    for i in range(300):
        source = rng.choice(["big", "big", "big", "mid", "Énd", None])
        rows.append((i, " ".join(f"d{i}w{k}" for k in range(rng.choice([0, 1, 5, 40, 300]))), source, "kept", 7))
    rows += [(900, None, "nulls", "", 1), (900, None, "nulls", "", 1), (None, "a  b\tc", "mid", "", 1), (None, "a  b\tc", "mid", "", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, block string, row int")


def test_documents_are_taken_by_their_sources_targets(corpus):
    rows, docs = corpus
    first = mixing.words_taken(docs.repartition(3), [5, 2, 1], block_words=8).collect()
    again = mixing.words_taken(docs.repartition(7), [5, 2, 1], block_words=8).collect()
    assert sorted(first, key=repr) == sorted(again, key=repr)
    assert Counter((r.doc_id, r.size) for r in first) == Counter((r[0], len((r[1] or "").split())) for r in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in first)
    by_source = {}
    for r in first:
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    assert sum(target for _, target in by_source) == pytest.approx(1.5 * sum(r.size for r in first))
    for (_, target), taken in by_source.items():
        assert sum(taken) == pytest.approx(target, rel=0.02, abs=8)


def test_blocks_hold_the_words_in_order(corpus):
    rows, docs = corpus
    blocks = mixing.mixed_blocks(docs, {"big": 1, "mid": 2, "Énd": 1, "nulls": 1, None: 3}, block_words=8).collect()
    assert len({(b.shard, b.slot) for b in blocks}) == len(blocks)
    laid = {}
    for i, text, source, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        laid.setdefault(source, []).extend((text or "").split())
    cut = {s: [" ".join(w[i : i + 8]) for i in range(0, len(w), 8)] for s, w in laid.items()}
    for source in cut:
        uses = Counter(b.text for b in blocks if b.source == source)
        assert set(uses) <= set(cut[source])
        each = [uses[text] for text in cut[source]]
        assert not each or max(each) - min(each) <= 1


def test_no_documents_give_no_mix(corpus):
    none = corpus[1].where("doc_id < 0")
    assert mixing.words_taken(none, [1]).collect() == [] and mixing.mixed_blocks(none, [1]).collect() == []
