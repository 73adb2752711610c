"""Main text, URL verdicts, vector search, source mix and class n-grams on small made-up rows."""

from __future__ import annotations

import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalake.llm.class_ngrams import classify_words, encode_blocks, exchange_clusters, score_corpus
from vitalake.llm.main_text import extract_main_text, main_text
from vitalake.llm.nearest_vectors import nearest_vectors
from vitalake.llm.source_mix import mix_sources, take_mix
from vitalake.llm.url_filter import UrlRule, judge_urls

PAGE = """<!doctype html><head><title>No</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div><main><article>
<header><h1>A &amp; B</h1></header><script>var a = "</p>";</script><p>First <b>bold</b>
 line<br>goes on.<p>Second&nbsp;one<aside>Related</aside><p>3<!-- no --></p>
<div id="comments"><p>Great!</p></div></article></main><form>Search</form><footer>&copy; us</footer>"""


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    text = "A & B\n\nFirst bold line goes on.\n\nSecond one\n\n3"
    assert extract_main_text(PAGE) == text
    assert extract_main_text("<article><p>" + "long " * 50_000) == ("long " * 50_000).strip()
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<nav>menu"), (1, PAGE)], "text int, html string")
    assert sorted(r[0] for r in pages.select(main_text("html")).collect()) == ["", "", "", text, text]


def test_an_article_stays_whole_around_what_it_skips():
    boxes = "<aside>Advert</aside><div class='share'>Share</div><form>Newsletter</form>"
    for name in ("article", "main"):
        assert extract_main_text(f"<{name}><p>First part{boxes}<p>Second{boxes}<p>Third</{name}><p>Other") == "First part\n\nSecond\n\nThird"
    quoting = f"<main><p>Top<article><p>Before<article>Quoted</article>{boxes}<p>After</article><article>Next</article></main>"
    assert extract_main_text(quoting) == "Before\n\nQuoted\n\nAfter"


def test_names_around_an_article_do_not_hide_it():
    for opening in ('<div class="layout with-sidebar"><article>', '<article class="post comments-open">', "<article class=related>", '<section id="header"><div><article>'):
        assert extract_main_text(f"<p>Site</p>{opening}<p>The article<div class='x comments'>Great!</div></article>") == "The article"
    assert extract_main_text("<div class='page with-sidebar'><p>No article element</p></div>") == "No article element"


LONG = "One paragraph of the article, with several words in it. " * 3


@pytest.mark.parametrize(
    "page",
    [
        "<article>{}</article><section class='comments'><article class='comment'><p>{long}{long}{long}</p></article></section>",
        "<article>{}</article><div id='comments'><article><p>{long}{long}{long}</p></article></div>",
        "<div><a href='/'>Home</a> <a href='/a'>About us</a></div><div>{}</div><div>© 2024 Example</div>",
        "<body><div>Home | About us</div>{}<div>© 2024 Example</div></body>",
        "<div class=siteHeader>{long}</div><div>{}<div class='comments-section'><p>{long}</div></div><div class=user-comment>{long}</div><p class='site-footer'>{long}",
        "<nav><ul><li><a>Home</a><li>About</ul><div>{}</div>",
        "<article>{}<svg><path></svg></article>",
    ],
)
def test_the_article_alone_and_whole(page):
    boxes = "<div class=advert>Advert</div><div class='share-bar'>Share</div><form>Letter</form>"
    article = f"<h1>Title</h1><p>Short.</p>{boxes}<p>{LONG}</p>{boxes}<p>{LONG}</p><p>End.</p>"
    assert extract_main_text(page.replace("{}", article).replace("{long}", LONG)) == f"Title\n\nShort.\n\n{LONG.strip()}\n\n{LONG.strip()}\n\nEnd."


def test_broken_pages_take_time_in_proportion():
    started = time.monotonic()
    for part in ("<b x ", "<div>", "<div class=ad>", "</div>", "<p>a", "<!-- ", "<a '", "<li>x", "<svg>", "<", "<nav><p>x", "<td><div>x"):
        extract_main_text(part * 20_000)
    assert time.monotonic() - started < 20


def test_a_self_closing_svg_hides_nothing():
    assert extract_main_text('<svg class="icon"/><article><p>Before <svg/>and after<svg><text>No</text></svg></article>') == "Before and after"


def test_rules_then_models_judge_urls(spark):
    rng = random.Random(1)
    good, bad = ["garden", "forest", "meadow"], ["casino", "jackpot", "poker"]
    urls = [f"https://{rng.choice(names)}{rng.randint(0, 99)}.{end}/p/{i}" for i in range(80) for names, end in ((good, "ok"), (bad, "no"), (good, "net"), (bad, "net"))]
    odd = [None, "", "no scheme", "http://", "HTTP://A.OK?x=/", "x://SUB.a.ok/p?q#f", urls[0]]
    rules = [UrlRule("ok", "/", True), UrlRule("no", "/", False), UrlRule("a.ok", "/p", False)]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(rows) == len(urls) + len(odd)
    unruled = [(rows[i].verdict == "allow") == any(g in url for g in good) for i, url in enumerate(urls) if ".net/" in url]
    assert np.mean(unruled) > 0.95
    last = [rows[len(urls) + i] for i in range(len(odd))]
    assert [(r.host, r.path, r.rule) for r in last[:6]] == [("", "", None)] * 4 + [("a.ok", "", None), ("sub.a.ok", "/p", "a.ok/p")]
    assert last[5].verdict == "block" and last[6].verdict == "allow"
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_vector_search_finds_what_brute_force_finds(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(60, 24))
    vectors = (centres[rng.integers(0, 60, 1500)] + 0.4 * rng.normal(size=(1500, 24))) * rng.uniform(0.5, 2, (1500, 1))
    vectors[200:260] = vectors[200]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [float("inf")] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, bucket_part=50).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, near in found.items():
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(1500), -np.round(scores, 9))) if i != query][:10]
        assert len(near) == 10 and np.allclose([s for _, s in near], scores[[i for i, _ in near]])
        hits += len(set(order) & {i for i, _ in near})
    assert hits / (10 * len(found)) >= 0.9
    few = nearest_vectors(table.filter("vec_id < 4 OR vec_id >= 5000"), F.col("vec_id") % 2 == 0, k=10)
    assert few.count() == 6
    assert nearest_vectors(table.filter("vec_id >= 5000"), F.lit(True)).count() == 0


def test_one_long_vector_does_not_hide_the_others(spark):
    vectors = np.random.default_rng(9).normal(size=(1200, 100))
    vectors[7] *= 100
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).collect():
        found[r.query_id].add(r.vec_id)
    assert len(found) == 60 and all(len(near) == 10 for near in found.values())
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert sum(len(near & set(np.argsort(-scores[query])[:10])) for query, near in found.items()) >= 0.9 * 600


def test_sources_meet_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["a", "a", "a", "b", "c", None]), "clash") for i in range(4000)]
    docs = spark.createDataFrame([*rows, (9000, None, "a", ""), (9001, "", None, "")], "doc_id long, text string, source string, size string")
    mixed = mix_sources(docs).collect()
    assert len(mixed) == docs.count() and max(r.copies for r in mixed) <= 2
    total = sum(r.size for r in mixed)
    sources = {r.source: (r.source_size, r.target) for r in mixed}
    assert abs(sum(t for _, t in sources.values()) - 1.5 * total) < 1
    assert all(t <= 2 * s + 1e-6 for s, t in sources.values())
    for source, (_, target) in sources.items():
        assert abs(sum(r.copies * r.size for r in mixed if r.source == source) - target) <= 60
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    taken = take_mix(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in mixed)
    assert mix_sources(docs.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "one two", "a"), (None, "", "a"), (None, "three", "a"), (1, "four", "a")], "doc_id long, text string, source string")
    assert sorted(r.text for r in take_mix(unnamed, total_share=2).collect()) == ["four", "four", "one two", "one two", "three", "three"]


def test_class_model_beats_single_words_on_held_out_texts(spark):
    rng = random.Random(7)
    nouns, verbs = [f"noun{i}" for i in range(40)], [f"verb{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choice((nouns, verbs)[k % 2]) for k in range(40)), "clash") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, ""), (901, " ", ""), (902, "Unseen NOUN1", "")], "doc_id long, text string, score string")
    held_out = F.col("doc_id") % 4 == 2
    found = {r.doc_id: r for r in score_corpus(docs, held_out).collect()}
    assert len(found) == 403 and found[900].n_tokens == found[901].n_tokens == 1
    assert (found[902].held_out, found[902].n_tokens, found[902].n_known) == (True, 3, 2)
    held = [r for i, r in found.items() if r.held_out and i < 900]
    # Knowing whether a noun or a verb comes next halves the choice: 0.3 less per word.
    assert sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held) > 0.25
    assert score_corpus(docs.limit(0), held_out).count() == 0


def test_rare_words_get_the_class_of_their_neighbours(spark):
    rng = random.Random(8)
    # 1,600 frequent words fill the keys of their own; the rare ones all end alike.
    frequent = [[f"{kind}{i}" for i in range(800)] for kind in ("noun", "verb")]
    rare = [[f"{kind}{i}xyz" for i in range(100)] for kind in ("thing", "doing")]
    texts = [" ".join(rng.choice(frequent[k % 2]) for k in range(400)) for _ in range(200)]
    texts += [" ".join([rng.choice(frequent[1 - kind]), word, rng.choice(frequent[1 - kind])]) for kind in (0, 1) for word in rare[kind] for _ in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    blocks = encode_blocks(docs, F.lit(False)).cache()
    words = blocks.select(F.inline(F.arrays_zip("words", "counts"))).groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n"))
    own = {r.word: i for i, r in enumerate(words.orderBy(F.col("word") != "", F.desc("n"), "word").limit(1536).collect())}
    classes = {r.word: r["class"] for r in classify_words(blocks, words, own).collect()}
    assert len(classes) == 1801 and not own.keys() & {*rare[0], *rare[1]}
    things, doings = ({classes[word] for word in words} for words in rare)
    assert not things & doings


def test_exchange_parts_keys_by_their_neighbours():
    pairs = np.zeros((8, 8))
    pairs[:4, 4:], pairs[4:, :4] = np.random.default_rng(1).integers(5, 15, (2, 4, 4))
    member = exchange_clusters(pairs, classes=2)
    assert len(set(member[:4])) == len(set(member[4:])) == 1 and member[0] != member[4]
