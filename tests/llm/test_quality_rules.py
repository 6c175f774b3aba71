import re
from collections import Counter

from panelkit.llm import quality_rules as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed
    )


def test_counts_match_a_plain_count(make_docs, odd_texts):
    passage = " ".join(f"p{i}" for i in range(10))
    texts = [*odd_texts, f"{passage} between {passage} x y {passage}", "a a a a a a a a a a a a"]
    got = {r["doc_id"]: r for r in q.measure(make_docs(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:7] == by_hand(text), repr(text)
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_prose_is_kept_and_junk_is_not(make_docs):
    prose = "It was late when the train left the small town, and nobody on the platform had waited to see it go away."
    junk = " ".join(f"{w}%%%" for w in prose.split())
    stutter = " ".join(w for w in prose.split() for _ in range(5))
    kept = q.keep_good(make_docs([prose, junk, stutter, prose, None]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3]
    assert kept.columns == ["doc_id", "text", "row", "print"]


def test_order_of_rules_does_not_change_the_verdict(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    rules = q.BASE_RULES + q.SHAPE_RULES
    verdicts = [
        docs.where(q.with_document(docs["text"], lambda d, r=r: q.cascade(r, d))).select("doc_id").collect()
        for r in (rules, rules[::-1])
    ]
    assert sorted(verdicts[0]) == sorted(verdicts[1])


def test_cost_of_a_rule_is_its_own(make_docs):
    texts = [" ".join(f"w{i * k % 997}" for k in range(900)) for i in range(1, 600)]
    rules = [q.Rule("nothing", lambda d: d.n_words < 0), q.BASE_RULES[1], q.Rule("all", lambda d: d.n_words > 0)]
    found = q.rejections_and_seconds(make_docs(texts), rules)
    assert found["nothing"][0] == 0 and found["all"][0] > 500
    assert found["nothing"][1] < found["repeated_passages"][1] / 3
    assert [r.name for r in q.by_rejection_per_cost(make_docs(texts), rules)][0] == "all"


def test_empty_table(make_docs):
    assert q.measure(make_docs(["a"]).limit(0)).count() == 0
