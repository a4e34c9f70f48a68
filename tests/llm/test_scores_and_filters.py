"""Filters, classifiers and mixing: brute force, held-out accuracy and odd rows."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm import lm_scoring
from reelscope.llm.decontaminate import benchmark_matches
from reelscope.llm.lm_scoring import score_documents
from reelscope.llm.main_text import LABELLED, block_features, extract_main_text, grow_tree, judge, text_blocks
from reelscope.llm.mixing import mix_to_targets
from reelscope.llm.quality import score_quality
from reelscope.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, lang string, source string"
# Made up for the test: null and empty texts, null ids, repeated rows, one very long text.
ODD = [(1, None, None, None), (2, "", "en", "a"), (3, " \n", "en", None), (None, "some words", "de", "a"),
       (4, "Good text. " * 20_000, "en", "a"), (5, "same", "en", "b"), (5, "same", "en", "b"), (6, "!!!", None, "b")]


@pytest.fixture(scope="module", params=["odd", "empty"])
def odd(request, spark):
    rows = spark.createDataFrame(ODD if request.param == "odd" else [], DOCS)
    return rows.withColumn("id", F.lit("clash")).withColumn("n", F.lit(0)).withColumn("score", F.lit(None).cast("int"))


def test_odd_rows_keep_their_places(odd, spark):
    labels = spark.createDataFrame([(1, 1), (5, None), (None, 0)], "doc_id long, quality int")
    pages = odd.select(F.col("doc_id").alias("page_id"), F.col("text").alias("html"), F.col("source").alias("url"), "id", "n")
    n = odd.count()
    for found in (score_quality(odd, labels), score_documents(odd), mix_to_targets(odd), judge_urls(pages, []),
                  extract_main_text(pages)):
        assert found.count() == n


def windows(words, length):
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


@pytest.mark.parametrize("block", [50_000, 40])
def test_benchmark_matches(spark, small_dir, block):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select(F.col("item_id").cast("string"), "text")
    # Made-up odd items and documents: short, empty, null and overlapping.
    items = items.union(spark.createDataFrame([("s", "Zqx1 zqx2"), ("n", None), ("e", " ,"), ("t", "zqx2")], "a string, b string"))
    docs = docs.union(spark.createDataFrame([(10**6, "a ZQX1-zqx2 zqx2 b"), (10**6 + 1, None)], "a long, b string"))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(lower))
    phrases = {r.item_id: windows(split(r.text), 10) for r in items.collect()}
    expected = {}
    for r in docs.collect():
        words, hit, found = split(r.text), set(), set()
        for size in {len(w) for ws in phrases.values() for w in ws}:
            for i in range(len(words) - size + 1):
                w = tuple(words[i:i + size])
                if holders := [k for k, ws in phrases.items() if w in ws]:
                    hit.update(range(i, i + size))
                    found.update(holders)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[r.doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    got = benchmark_matches(docs, items, query_block=block).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got} == expected
    assert sum(v[4] for v in expected.values()) > 1


def test_benchmark_matches_of_odd_rows(odd, spark):
    items = spark.createDataFrame([("a", "same")], "item_id string, text string")
    got = benchmark_matches(odd, items).collect()
    assert len(got) == odd.count() and all(r.contaminated == (r.doc_id == 5) for r in got)
    # Made up for the test: two rows without an id, and two texts under one.
    docs = spark.createDataFrame([(None, "the same"), (None, "other"), (7, "same same"), (7, None)], "doc_id long, text string")
    got = [(r.doc_id, r.n_words, r.n_hit) for r in benchmark_matches(docs, items).collect()]
    assert sorted(got, key=str) == sorted([(None, 2, 1), (None, 1, 0), (7, 2, 2), (7, 0, 0)], key=str)


def test_benchmark_words_nearby_without_the_rarest(spark):
    """Eight of ten words are a proximity match, whichever are missing and whether or not other documents have those."""
    item = [f"word{i}" for i in range(10)]
    texts = [" ".join("other" if i in gone else w for i, w in enumerate(item)) for gone in ((0,), (0, 1), (4, 9), (0, 1, 2))]
    for last in ("", "word0"):
        docs = spark.createDataFrame(list(enumerate([*texts, last])), "doc_id long, text string")
        got = benchmark_matches(docs, spark.createDataFrame([("a", " ".join(item))], "item_id string, text string"))
        assert [(r.n_near, r.contaminated) for r in got.orderBy("doc_id").collect()] == [(1, False)] * 3 + [(0, False)] * 2


def test_quality_on_held_out_labels(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    rows = score_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_url_rules_and_models(spark):
    rules = [("allow", "org/"), ("block", "bad.org/"), ("block", "com/x/")]
    # Made-up addresses; hosts of unknown domains resemble accepted or rejected ones.
    urls = [f"http://news{i}.org/story/{i}" for i in range(60)] + [f"http://a{i}.com/x/buy-now-{i}" for i in range(60)]
    urls += ["HTTP://Www.BAD.org/a?b#c", "http://notbad.org/a", "http://x.com", None, "no scheme", "http://q.net/buy-now-7",
             "http://q.net/story/9"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert (got[120].host, got[120].path, got[120].rule, got[120].verdict) == ("www.bad.org", "/a", "bad.org/", "block")
    assert got[121].rule == "org/" and got[122].rule is None
    assert [(got[i].host, got[i].path, got[i].rule) for i in (123, 124)] == [("", "", None)] * 2
    assert got[125].verdict == "block" and got[126].verdict == "allow"


def test_main_text(spark):
    page = ("<html><head><title>no</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><!-- no --><div class='ad'>"
            "Buy this now.</div><article><h1>A &amp; B</h1><script>var t='</p>';</script><p>One <b>two</b>\n three.<p>Er.</p>"
            "<div class=comments><p>First!</p></div></article><aside>See also</aside><footer>&copy; me</footer>")
    got = extract_main_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first()
    assert got.text == "A & B\n\nOne two three.\n\nEr." and got.n_chars == len(got.text)


def main_text_of(page):
    table = np.array(LABELLED, dtype=float)
    blocks = text_blocks(page)
    keep = judge(grow_tree(table[:, :-1], table[:, -1] == 1), block_features(blocks))
    return [b[0] for b, kept in zip(blocks, keep) if kept]


LINKS = "<a href=x>Home</a> <a href=y>All news</a>"


@pytest.mark.parametrize("before", ["", f"<nav>{LINKS}</nav>", f"<div>{LINKS}</div>"])
@pytest.mark.parametrize("after", ["", f"<footer>{LINKS}</footer>", f"<div>{LINKS}</div>"])
def test_main_text_between_links(before, after):
    """An article keeps its headline after navigation, its last paragraph before a list of links, and a lone one."""
    many = "This paragraph has quite a few more words than the headline. " * 3
    for texts in (["Short headline", many.strip(), "The end."], [many.strip()], ["Brief."]):
        article = "".join(f"<p>{t}</p>" for t in texts)
        assert main_text_of(f"{before}<article>{article}</article>{after}") == texts
    assert main_text_of(f"{before}<h1>Short headline</h1><p>{many}</p>{after}") == ["Short headline", many.strip()]


@pytest.mark.parametrize("page", [
    "<div class='site no-sidebar'><article><p>One.</p><p>Two.</p></article></div>",
    "<div class='site no-sidebar'><p>One.</p><p>Two.</p></div>",
    "<div class='site sidebar-left'><article><p>One.</p><p>Two.</p></article></div>",
    "<div id=share-page><div><main><p>One.</p><p>Two.</p></main></div></div>",
    "<link id='share-css'><hr class='social'><input id='nav-toggle'><article><p>One.<hr class=social><p>Two.</article>",
    "<article><p>One.<p class=notice>Careful!<p>Two.</article>",
    "<article><p>One.<ul><li class=promo>Buy!<li>Two.</ul></article>",
    "<article><p>One.</p><div class=comments><article>First!</article></div><p>Two.</p></article>",
    "<article><p>One.</p><p>Two.</p></article><div class=comments><article class=comment>First!</article></div>",
    "<table><tr><td class=menu>Home<td><article>One.<table><tr><td class=ad>Buy!</table><p>Two.</article></table>"])
def test_main_text_in_and_after_named_elements(page):
    assert main_text_of(page) == ["One.", "Two."]


def test_masked_model_learns_and_its_gradients_hold(spark):
    rng = np.random.default_rng(3)
    w = lm_scoring.new_weights(1)
    left, right, counts = np.array([1, 2, 9]), np.array([4, 2, 0]), rng.integers(0, 5, (3, lm_scoring.TOKENS)).astype(float)
    row, token = np.indices(counts.shape).reshape(2, -1)
    loss = lambda: -(lm_scoring.log_chances(w, left[row], right[row], token) * counts.ravel()).sum() / counts.sum()
    slopes = lm_scoring.gradients(w, left, right, row, token, counts.ravel())
    for name, at in (("left", (2, 3)), ("right", (0, 1)), ("hidden", (5, 7)), ("out", (3, 200)), ("bias", (8,))):
        w[name][at] += 1e-5
        up = loss()
        w[name][at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - slopes[name][at]) < 1e-6
        w[name][at] += 1e-5
    texts = [(i, "the cat sat on the mat " * 30) for i in range(40)] + [(99, "mat on cat the the sat " * 30)]
    scores = {r.doc_id: r.mean_log_likelihood for r in score_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert scores[0] > scores[99]


def test_training_lays_out_few_words_at_once():
    """The batches are those of all texts together, but memory for only a small part of them is ever needed."""
    draw = np.random.default_rng(5)
    texts = [None, ""] + [" ".join(map(str, draw.integers(0, 5000, 400))) for _ in range(2000)]
    known = np.zeros(0, dtype=np.uint64)
    _, *whole = lm_scoring.contexts(texts, known, 100)
    tracemalloc.start()
    seen = 0
    for left, right, row, token, n in lm_scoring.word_examples(texts, known, 100, 3000):
        part = slice(seen, seen + 3000)
        assert all(np.array_equal(a, b[part]) for a, b in zip((token, left, right), whole))
        assert np.array_equal(row, np.arange(len(token))) and n.sum() == len(token)
        seen += len(token)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == 800_000 and peak < 20e6


def test_rare_words_have_their_own_probabilities(spark):
    """Words beyond the most frequent ones: known ones score above unknown ones of the same shape, by their counts."""
    draw = np.random.default_rng(4)
    word = lambda i: "b" + "".join(chr(97 + i // 26 ** k % 26) for k in range(3)) + "k"
    texts = [(i, " ".join(word(k) for k in draw.permutation(400))) for i in range(30)]
    texts += [(100, " ".join(word(k) for k in range(300, 400))), (101, " ".join(word(k) for k in range(5000, 5100)))]
    got = {r.doc_id: r.mean_log_likelihood for r in score_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[100] > got[101] + 1


def test_mixture_reports_targets_that_cannot_hold(spark):
    rows = spark.createDataFrame([(i, "some words", lang, source) for i, (lang, source) in
                                  enumerate([("en", "a"), ("en", "b"), ("de", "c")] * 9)], DOCS)
    with pytest.raises(ValueError, match="xx"):
        mix_to_targets(rows, targets={"lang": {"en": 0.5, "xx": 0.5}})
    with pytest.warns(UserWarning, match="can't all be met"):
        mix_to_targets(rows, targets={"lang": {"en": 0.9, "de": 0.1}, "source": {"a": 0.1, "b": 0.1, "c": 0.8}})


def test_mixture_meets_its_targets(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    want = {"lang": {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}}
    mixed = mix_to_targets(docs, targets=want, share=0.2)
    expected = mixed.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("probability") * F.col("weight")).alias("t")).collect()
    total = sum(r.t for r in expected)
    for r in expected:
        assert abs(r.t / total - want["lang"][r.lang]) < 0.02
    assert mixed.where("kept and probability = 0").count() == 0


# Made up for the test: pages around the same two paragraphs, as common site software writes them.
@pytest.mark.parametrize("page", [
    "<form id=aspnetForm><nav><a href=/>Home</a></nav><article><p>One.</p><p>Two.</p></article></form>",
    "<article><div class='elementor-widget'><p>One.</p></div><div class=widget-text><p>Two.</p></div></article>",
    "<article><p>One.</p><section id=share-price><p>Two.</p></section><div class='share-buttons'>Tell others</div></article>",
    "<article><p>One.</p><svg viewBox='0 0 1 1'/><p>Two.</p><svg><text>Label</text></svg></article>",
    "<article><p>One.</p><button-group></button-group><p>Two.</p><button>Send</button></article>",
    "<article><p>One.</p><p>Two.</p></article><form><p>Your name and address, please.</p></form>"])
def test_main_text_inside_wrappers(page):
    assert main_text_of(page) == ["One.", "Two."]


def test_main_text_of_a_page_in_a_form_without_article():
    long = "Some words of a longer paragraph that stands in the page. " * 5
    page = f"<form><ul class=menu><li><a href=/>Home</a></li></ul><div><p>{long}</p><p>{long}</p></div></form>"
    assert main_text_of(page) == [long.strip()] * 2
