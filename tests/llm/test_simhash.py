import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from panelkit.llm import simhash
from panelkit.llm.components import star_components


def by_hand(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_groups_match_all_pairs(make_docs, odd_texts):
    rng = random.Random(5)
    long_text = [f"w{rng.randrange(10**6)}" for _ in range(1500)]
    near = []
    for _ in range(12):
        words = long_text.copy()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    texts = [*odd_texts, *near, near[0], "Ärger A B c", "Ärger a b C"]
    prints = [by_hand(t) for t in texts]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(make_docs(texts)).collect()}
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == least_reachable(prints, 4)


def test_tiles_find_every_link_of_random_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 50)
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(150)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints[:100] for _ in range(2)]
    prints = list(dict.fromkeys(prints))
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p, i) for i, p in enumerate(signed)], "print long, best long")
    got = {r["print"]: r["least"] for r in simhash.groups(table, "best").collect()}
    assert [got[p] for p in signed] == least_reachable(prints, 4)


def test_one_of_each_group_stays(make_docs):
    text = " ".join(f"word{i}" for i in range(50))
    docs = make_docs([text, text, "other words here", None, "", text], ids=[7, 7, 3, None, 1, None])
    kept = simhash.keep_one_of_each(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 7]
    assert kept.columns == docs.columns
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (700, 700), (None, 3)]
    got = {r["node"]: r["root"] for r in star_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {501: 500}
