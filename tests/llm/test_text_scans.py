import hashlib
import re
import time

from pyspark.sql import functions as F

from panelkit.llm import licenses, sketches, toxicity, wrappers


def test_edited_copies_and_sketches(make_docs, odd_texts):
    got = {r["doc_id"]: r for r in sketches.compare_with_edits(make_docs(odd_texts)).collect()}
    texts = [t or "" for t in odd_texts]
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        following = texts[i - 1]  # ids descend, and the first follows the last
        n = len(text) // 3
        edited = text[: len(text) - n] + following[:n]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest(), repr(text)
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
    assert got[6]["fingerprint"] == got[7]["fingerprint"] and got[7]["near_next"] == 1
    assert 0.5 < got[9]["near_edited"] < 0.8 and got[10]["near_next"] > 0.9
    assert sketches.compare_with_edits(make_docs(["a"]).limit(0)).count() == 0


def plain_sketch(spark, texts):
    """The hashes below the bound, of shingles made in Python; only the hash function is Spark's."""
    cut = [[c.lower() if "A" <= c <= "Z" else c for c in t or ""] for t in texts]
    words = [re.findall(r"[^\x20\x09-\x0D]+", "".join(t)) for t in cut]
    shingles = [[w[i : i + 5] for i in range(max(1, len(w) - 4))] if w else [] for w in words]
    rows = [(i, s) for i, doc in enumerate(shingles) for s in doc]
    hashed = spark.createDataFrame(rows, "doc int, words array<string>").selectExpr(
        "doc", "shiftrightunsigned(xxhash64(transform(words, w -> xxhash64(w))), 1) AS of_list",
        "size(words) AS n", "shiftrightunsigned(xxhash64(xxhash64(words[0]), xxhash64(get(words, 1)), xxhash64(get(words, 2)), xxhash64(get(words, 3)), xxhash64(get(words, 4))), 1) AS of_five",
    )
    out = [set() for _ in texts]
    for r in hashed.collect():
        out[r["doc"]].add(r["of_five"] if r["n"] == 5 else r["of_list"])
    return out


def test_sketches_keep_the_same_fraction_of_every_document(spark, make_docs, odd_texts):
    long_text = " ".join(f"w{i}" for i in range(8000))
    texts = [*odd_texts, long_text, " ".join(f"w{i}" for i in range(2000, 9000)), "five words make one shingle"]
    rows = make_docs(texts).select("doc_id", sketches.sketch(F.col("text")).alias("s")).collect()
    kept, every = {r["doc_id"]: r["s"] for r in rows}, plain_sketch(spark, texts)
    for i in range(len(texts)):
        assert kept[i] == sorted(h for h in every[i] if h <= sketches.BOUND), repr(texts[i])[:80]
    assert abs(len(kept[len(texts) - 3]) / len(every[-3]) - 0.25) < 0.03
    a, b = len(texts) - 3, len(texts) - 2
    pair = spark.createDataFrame([(kept[a], kept[b])], "a array<long>, b array<long>")
    estimate = pair.select(sketches.containment(pair["a"], pair["b"])).first()[0]
    assert abs(estimate - len(every[a] & every[b]) / len(every[a])) < 0.05


def test_sketches_merge_and_compare_unequal_documents(spark):
    words = [f"w{i}" for i in range(6000)]
    row = spark.createDataFrame([(" ".join(words), " ".join(words[1000:2500]), " ".join(words[:3002]), " ".join(words[2998:]))])
    whole, part, first, second = (sketches.sketch(row[c]) for c in row.columns)
    both = sketches.merged(first, second)
    got = row.select(
        sketches.containment(part, whole), sketches.containment(whole, part), sketches.containment(whole, both)
    ).first()
    assert got[0] == 1 and abs(got[1] - 0.25) < 0.08 and got[2] > 0.98


def places(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [
        (i, label)
        for phrase, label in licenses.NAMES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), found


def test_license_names_match_a_plain_search(make_docs, odd_texts):
    texts = [
        *odd_texts,
        "Released under the MIT License. mit license, MIT-LICENSE",
        "GNU General Public License v3 or the Apache License",
        "CC BY-NC 4.0 and cc by cc by",
        "the gnu general license public",
        "Permission is hereby granted, free of charge, to any person obtaining one copy of this software and the associated documentation files",
    ]
    got = {r["doc_id"]: r for r in licenses.summary(licenses.scan(make_docs(texts))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, found = places(text)
        starts = [at for at, _ in found]
        want = (n, len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))
        assert tuple(got[i])[1:6] == want, repr(text)
        assert {x for _, x in found} <= set(got[i]["labels"].split(","))
    last = got[len(texts) - 1]
    assert last["labels"] == "mit" and last["base_labels"] == "" and 0.8 <= last["score"] < 1


def test_only_words_in_order_make_a_notice(make_docs):
    notice = next(t for t in licenses.NOTICES if t.startswith("redistribution and")).split()
    backwards = " x ".join(" ".join(notice[i : i + 2]) for i in reversed(range(len(notice) - 1)))
    scrambled = " ".join(w for i in reversed(range(0, len(notice) - 1)) for w in notice[i : i + 2])
    stretched = " ".join(f"{w} filler" if i % 2 else w for i, w in enumerate(notice))
    texts = [
        " ".join(notice), backwards, scrambled, stretched, "Mozilla Public Licence 2.0", "BSD 3-Clause License",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    ]
    got = {r["doc_id"]: r["labels"] for r in licenses.summary(licenses.scan(make_docs(texts))).collect()}
    assert [got[i] for i in range(len(texts))] == ["bsd", "", "", "", "mpl", "bsd", "mit"]


# The words and labels below are made up for the test.
def labelled(n):
    for i in range(n):
        calm = [f"The {w} was seen near the river." for w in ("boat", "bird", "house")]
        rude = i % 5 == 0
        yield " ".join([*calm[: i % 3], f"You are a {'nasty' if i % 2 else 'nastier'} blorp{i % 7}." if rude else "All was well.", *calm]), int(rude)


def test_toxic_sentences_are_learnt_from_document_labels(make_docs):
    model = toxicity.fit(list(labelled(300)))
    score, found = model.of_document("The boat was seen. A nasty blorp9 came. All was well.")
    assert score > 0.5 and [(i, s) for i, _, s in found] == [(1, "A nasty blorp9 came")]
    assert model.of_document("The bird was well.")[0] < 0.2
    texts = ["A nasty blorp9 came.", "The bird was well.", None, ""]
    rows = {r["doc_id"]: r["score"] for r in toxicity.score(make_docs(texts), model).collect()}
    assert rows[0] > 0.5 and rows[1] < 0.2 and rows[2] == rows[3] == 0
    assert sorted(r["doc_id"] for r in toxicity.keep_civil(make_docs(texts), model).collect()) == [1, 2, 3]


def test_documents_may_have_labels_of_their_own(spark, make_docs):
    examples = list(labelled(60))
    docs = make_docs([t for t, _ in examples]).withColumn("toxic", F.lit("other"))
    labels = spark.createDataFrame([(i, n) for i, (_, n) in enumerate(examples)], "doc_id long, toxic int")
    assert toxicity.fit_on(docs, labels).weights == toxicity.fit(sorted(examples)).weights


def test_length_alone_is_not_toxic():
    unexplained = [("All was well.", 1)] * 15  # labelled toxic without a telling word
    model = toxicity.fit([*labelled(300), *unexplained])
    clean = "The boat was seen near the river. " * 50_000
    assert model.of_document(clean)[0] < 0.01
    assert model.of_document(clean + "A nasty blorp9 came.")[0] > 0.5


def test_clean_documents_stay_clean_when_joined(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id")
    examples = [(r["text"], r["toxic"]) for r in rows.where("toxic IS NOT NULL").collect()]
    model = toxicity.fit(examples)
    clean = [t for t, label in examples if not label and model.of_document(t)[0] < 0.3]
    assert len(clean) > 0.9 * sum(1 - label for _, label in examples)
    joined = "\n".join(clean)
    joined = "\n".join([joined] * (1 + 50_000 // len(toxicity.sentences(joined))))
    assert len(toxicity.sentences(joined)) >= 50_000 and model.of_document(joined)[0] < 0.3


def test_model_without_examples_scores_low():
    assert toxicity.fit([]).of_document("any text")[0] < 0.3


def test_held_out_toxicity(spark, data_dir):
    scores = toxicity.toxicity_scores(spark, f"{data_dir}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in scores.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    found, missed, wrong = counts.get((1, 1), 0), counts.get((1, 0), 0), counts.get((0, 1), 0)
    assert found / (found + missed) > 0.8 and found / (found + wrong) > 0.9


PAGE = (
    "<html><head><title>T</title></head><body><nav><a>Home</a></nav><header>Site</header>"
    "<div class='post'><h2>Tea &amp; more</h2>{}<div class='comments'><p>no</p></div></div>"
    "<aside>x</aside><script>var a = '</p>';</script><footer>f</footer></body></html>"
)


def test_main_text_of_pages(spark):
    pages = [
        PAGE.format("<p>One  <b>t</b>wo</p><p>Three"),
        PAGE.format("<p>Four<br>five</p><!-- <p>six</p> --><ul><li>seven<li>eight</ul>"),
        "<article><h1>A</h1><p class=ad>Buy<br>Call <button>now</button> us</p><p>text &lt;b&gt;</article><p>after",
        "plain &eacute; text",
        None,
        "",
        "<p unclosed='",
    ]
    rows = [(i, None if i == 5 else "http://Host.example/p", p, "x") for i, p in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r["page_id"]: r["text"] for r in wrappers.extract(table).collect()}
    assert [got[i] for i in range(6)] == [
        "Tea & more One two Three", "Tea & more Four five seven eight", "A text <b>", "plain é text", "", ""
    ]
    assert wrappers.extract(table.limit(0)).count() == 0


def test_comments_in_article_elements_do_not_replace_the_article():
    page = (
        "<body><article class='post tea'><p>The kettle sings.</p></article>"
        "<div id='comments'><article class='answer'><p>A much longer remark by a reader of the page</p></article></div>"
        "<article class='comment'><p>Another remark, also longer than the text</p></article></body>"
    )
    assert wrappers.main_text(page, "article.post.beer") == "The kettle sings."


def test_layout_names_and_forms_do_not_hide_the_article():
    text = "<p>The kettle sings.</p><p>It boils.</p>"
    for page in (
        f"<article><div class='text has-sidebar'>{text}</div><div class='widget-sidebar'>x</div></article>",
        f"<body class='no-sidebar sidebar'><div>{text}</div><div class='comment-list'>{'A long remark. ' * 9}</div></body>",
        f"<body><form id=page><div>{text}</div><div class=ad_box>x</div></form></body>",
    ):
        assert wrappers.main_text(page, None) == "The kettle sings. It boils."


def test_hosts_decide_what_is_article_and_what_repeats(spark):
    """Plain paragraphs beside a list of teasers, with a notice that all pages repeat and a class of each page's own."""
    words = "kettle sings river boat house bird tea cup".split()
    texts = [" ".join(words[i % 8 :] + words) + f" {i}" for i in range(150)]
    rows = [
        (i, f"https://blog.example/{i}", f"<body><div class='story {chr(97 + i // 26)}{chr(97 + i % 26)}x'>"
         f"<p>{text}</p><div class='hint'>Read us daily</div><p>{text} again</p></div>"
         f"<div class='more'><h3>See {i}</h3><p>Short {i}</p><h3>Or {i}</h3><p>Brief {i}</p></div></body>")
        for i, text in enumerate(texts)
    ]
    got = {r["page_id"]: r["text"] for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{text} {text} again" for i, text in enumerate(texts)}


def test_page_cut_inside_a_tag_is_read_at_once():
    page = "<p>Text</p>" + "<a " + "b=\"c\" d='e' " * 5000 + "f=\"" + "g" * 1_000_000
    began = time.perf_counter()
    assert wrappers.main_text(page, None) == "Text"
    assert time.perf_counter() - began < 1


def test_shared_headings_stay_and_repeated_notices_go(spark):
    """Recipes with the same headings and the same appeal, which has a heading of its own."""
    rows = [
        (i, f"https://food.example/{i}", f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><p>Rice and {i} eggs</p><h2>Method</h2>"
         f"<p>Cook the rice for {i} minutes</p><div><h3>Like it?</h3><p>Read us daily</p></div></article>")
        for i in range(8)
    ]
    got = {r["page_id"]: r["text"] for r in wrappers.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Dish {i} Ingredients Rice and {i} eggs Method Cook the rice for {i} minutes" for i in range(8)}


def test_outlines_align_into_one_wrapper():
    pages = [PAGE.format("<p>a</p>" * n) for n in (1, 2, 5)] + [PAGE.format("<p>a</p><blockquote>q</blockquote><p>b</p>")]
    wrapper = wrappers.align([wrappers.outline(p) for p in pages])
    assert wrappers.main_container(wrapper) == "div.post"
    assert wrappers.align([wrapper, wrapper]) == wrapper
