"""License, personal data, benchmark, page and token scans against plain versions on small texts."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from terrace.llm import decontaminate, html_text, licenses, pii, token_counts
from terrace.llm.blocks import text_blocks

RNG = random.Random(3)
FILLER = " ".join(RNG.choice(["the", "of", "Zug", "é", "42", "x-y", "mit"]) for _ in range(30_000))


def test_text_blocks_are_cut_before_blanks():
    text = "ab  cd\n ef " * 50
    blocks = list(text_blocks(text, 7))
    assert "".join(b for _, b in blocks) == text
    assert all(text[o] in " \n" and text[o - 1] not in " \n" for o, _ in blocks[1:])
    assert list(text_blocks(None)) == list(text_blocks("")) == []


def _spans(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [
        (label, i)
        for label, phrase in licenses.PHRASES
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(found)


def test_license_phrases_match_a_word_search(make_docs, monkeypatch):
    monkeypatch.setattr(licenses, "_BLOCK", 64)
    texts = [
        None, "", "...", "MIT License", "the MIT-license; mit license mit license", "mit licenses", "Émit license",
        "GNU General Public License", "general public x public license", FILLER + " apache License " + FILLER,
        "general\nPUBLIC\nlicense Apache_License",
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        n_words, found = _spans(text)
        assert (got[i].n_words, sorted((s.label, s.start) for s in got[i].spans if s.base)) == (n_words, found)


def test_long_notices_may_lack_a_few_words(make_docs):
    notice = dict(licenses.NOTICES)["bsd"].split()
    texts = [" ".join(notice), " ".join(notice[:9] + ["newly", "added"] + notice[9:]), " ".join(notice[:12])]
    got = {r.doc_id: [s.label for s in r.spans] for r in licenses.scan_licenses(make_docs(texts)).collect()}
    assert got == {0: ["bsd"], 1: ["bsd"], 2: []}


def test_reserved_rights_are_a_notice_but_name_no_license(make_docs):
    texts = ["(c) Someone. All rights reserved.", "all rights are reserved", "MIT License. All Rights Reserved"]
    got = {r.doc_id: sorted((s.label, s.base) for s in r.spans) for r in licenses.scan_licenses(make_docs(texts)).collect()}
    assert got == {0: [("reserved", False)], 1: [], 2: [("mit", True), ("reserved", False)]}


def _entities(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_entities_match_plain_patterns():
    # Made-up strings in the shapes of personal data.
    texts = ["a@b.c@d.e x@@y.z .@-.-", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "4111 1111 1111 1111-2", "+49 (30) 1234-567 +1 2"]
    texts += ["".join(RNG.choice("a1@.+- 4") for _ in range(200)) for _ in range(300)]
    for text in texts:
        assert pii.find_entities(text) == _entities(text)
    assert pii.find_entities("9" * 50_000 + "a" * 50_000 + "1. " * 20_000) == _entities("9" * 50 + "a" * 50)


def test_terms_that_give_an_entity_away_are_found_and_taken_out(make_docs):
    # Made-up mentions: "falcon" always goes with one address, "mail" goes with all of them.
    texts = [f"n{i} falcon mail boss@x.example today{i}" for i in range(6)]
    texts += [f"k{i} mail p{i}@x.example then{i}" for i in range(30)] + ["copy badge q@x.example end"] * 9 + [None, ""]
    docs = make_docs(texts)
    found = pii.find_personal_data(docs)
    rows = {r.doc_id: r.spans for r in found.collect()}
    terms = {texts[i][s.start : s.end] for i, spans in rows.items() for s in spans if s.kind == "term"}
    assert terms == {"falcon"} and len(rows) == len(texts)
    clean = docs.join(found, "doc_id").where("doc_id = 0").select(pii.sanitized("text", "spans")).first()[0]
    assert clean == "n0  mail [EMAIL] today0"
    assert pii.find_personal_data(docs.where("false")).count() == 0


def test_terms_in_fixed_wording_give_an_entity_away(make_docs):
    # Made-up contact lines; one name always goes with one address.
    texts = [f"About topic{i}. Contact Jane Doe at jd@x.example for details" for i in range(6)]
    texts += [f"About thing{i}. Contact us at p{i}@x.example for details" for i in range(30)]
    rows = pii.find_personal_data(make_docs(texts)).collect()
    assert {texts[r.doc_id][s.start : s.end] for r in rows for s in r.spans if s.kind == "term"} == {"Jane", "Doe"}


def test_telling_terms_are_taken_out_wherever_they_stand(make_docs):
    # Made-up mentions of one address.
    far = " and so on" * 20
    texts = [f"n{i} falcon boss@x.example{far} Falcon falcon@y.example" for i in range(20)] + ["only falcon here"] * 2
    docs = make_docs(texts + [f"other text {i}" for i in range(200)] + [None])
    found = pii.find_personal_data(docs)
    clean = {r[0]: r[1] for r in docs.join(found, "doc_id").select("doc_id", pii.sanitized("text", "spans")).collect()}
    assert len(clean) == 223 and not any("falcon" in (t or "").lower() for t in clean.values())
    assert clean[0].count("[WORD]") == clean[0].count("[NAME]") == 1 and clean[20] == clean[21] == "only [WORD] here"


def test_disclosure_matches_counts_over_all_texts(make_docs):
    # Made-up mentions of five addresses among words that go with some of them more than with others.
    texts = []
    for i in range(400):
        who = i % 5
        near = [f"t{who if RNG.random() < 0.97 else RNG.randrange(9)}", RNG.choice(["mail", "write"]), f"x{i}"]
        texts.append(" ".join([*near, f"p{who}@x.example"]) if i % 3 else f"{near[0] if i % 40 == 0 else ''} other {i}")
    docs = make_docs(texts)
    words = [set(re.findall(r"\w+", t.lower())) for t in texts]
    want = {}
    for who in range(5):
        held = [i for i, t in enumerate(texts) if f"p{who}@" in t]
        for term in set().union(*(words[i] for i in held)) - {f"p{who}", "x", "example"}:
            both, n_term = sum(term in words[i] for i in held), sum(term in w for w in words)
            known = math.log2(both / n_term * 400 / len(held)) / math.log2(400 / len(held))
            if both >= 3 and known >= 0.9:
                want[f"p{who}@x.example", term] = pytest.approx(known)
    mentions = docs.select(F.col("doc_id").alias("row"), F.inline(F.pandas_udf(pii._entities, pii._FOUND)("text")["entities"]))
    got = pii.disclosing_terms(mentions, docs, "text").collect()
    assert want and {(r.value, r.term): r.disclosure for r in got} == want


def test_a_long_contact_list_is_read_quickly():
    # Made-up addresses; each looks for its neighbours among all others.
    rows = pii._described(" ".join(f"friend{i} a{i}@x.example" for i in range(20_000)))
    assert len(rows) == 20_000 and [w[0] for w in rows[500][5]] == [f"friend{i}" for i in range(499, 503)]


def test_leaked_items_are_found_and_others_left_alone(spark, make_docs):
    vocabulary = ["the", "of", "to"] + [f"term{i}" for i in range(200)]
    say = lambda n: " ".join(RNG.choice(vocabulary) for _ in range(n))
    items = [say(n) for n in (12, 30, 64, 65, 200)] + [None, "", "the of"]
    edited = items[1].split()
    edited[5] = "changed"
    docs = [say(500) + " " + i.upper().replace(" ", ", ") + " " + say(n) for n, i in enumerate(items[:5])]
    docs += [" ".join(edited), " ".join(items[1].split()[:15]), say(3000), "the of", None, ""]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.benchmark_leaks(make_docs(docs), table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(5)} | {(5, 1)}
    assert len(got) == 6 and all(r.first_word == 500 for r in got if r.doc_id < 3)
    assert decontaminate.benchmark_leaks(make_docs(docs), table.where("false")).count() == 0


@pytest.mark.parametrize("n_items", [0, 1, 300])
def test_search_finds_all_items_that_score_high_enough(n_items):
    draw = random.Random(n_items)
    word = lambda: f"w{int(draw.paretovariate(0.5)) % 500}"
    items = [[word() for _ in range(draw.randint(1, 60))] for _ in range(n_items)]
    index = decontaminate.ItemIndex([(i, " ".join(words)) for i, words in enumerate(items)])
    passages = [[word() for _ in range(100)] + draw.choice(items or [[]])[:28] for _ in range(200)]
    passages = [p + ["unknown"] * (128 - len(p)) for p in passages]
    mean = sum(map(len, items)) / max(n_items, 1)

    def weights(item):
        weight = {}
        for w in set(item):
            df, tf = sum(w in other for other in items), item.count(w)
            idf = math.log(1 + (n_items - df + 0.5) / (df + 0.5))
            weight[w] = idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(item) / mean))
        return {w: v / sum(weight.values()) for w, v in weight.items()}

    scores = {(p, i): sum(v for w, v in weight.items() if w in set(passage))
              for i, weight in enumerate(map(weights, items)) for p, passage in enumerate(passages)}
    want = {pair: score for pair, score in scores.items() if score >= 0.6}
    terms = np.array([[index.term.get(w, -1) for w in p] for p in passages])
    found = {(p, index.parts[part][0]): score for p, part, score in index.search(terms, 0.6)}
    assert found == pytest.approx(want) and bool(want) == bool(items)


def test_items_in_scripts_without_spaces_are_found(spark, make_docs):
    items = ["水在标准大气压下的沸点是多少度？一百度。", "日本で一番高い山は富士山です", "เมืองหลวงของประเทศไทยคือกรุงเทพ"]
    around = ["今天我们去公园散步，", "昨日は友達と映画を見ました。", "วันนี้อากาศดีมาก"]
    docs = [a + i + a for a, i in zip(around, items)] + around + ["plain words, " + items[0]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.benchmark_leaks(make_docs(docs), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 0), (1, 1), (2, 2), (6, 0)]


def test_items_spread_over_several_indexes_give_the_same_leaks(spark, make_docs, monkeypatch):
    items = [" ".join(f"i{i}w{j}" for j in range(20)) for i in range(12)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    monkeypatch.setattr(decontaminate, "INDEX_CHARS", 400)
    got = decontaminate.benchmark_leaks(make_docs(items), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(12)]


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="with-sidebar">
<header><a href=/>Home</a> Site</header><div id="main-menu"><a>x</a></div><div class="wrap"><div class="post">
<h1>Big &amp; news</h1><div class="text"><p>First para with   <a href=#>link</a> text that is long enough.<p><b>Second</b>
one&nbsp;here,<br>also long.<div class="cookie-notice">Cookies</div><ul><li>one<li>two</ul></div></div>
<div class="sidebar"><p>Other stories</p></div><div id="comments"><p>Great post!! I liked it</p></div></div>
<form>Mail <input></form><footer>(c) me</footer>"""


def test_page_text_is_the_article():
    want = ["Big & news", "First para with link text that is long enough.", "Second one here, also long.", "one", "two"]
    assert html_text.main_text(PAGE) == "\n\n".join(want)


@pytest.mark.parametrize(
    "html,text",
    [
        (None, ""), ("", ""), ("plain", "plain"), ("<p>a<p>b", "a\n\nb"), ("<div>3 < 4</div>", "3 < 4"), ("<!-- x", ""),
        ("<script>x", ""), ("<p>x</p><a href=", "x"), ("<nav>only a menu</nav>", ""), ("<div>" * 5000 + "deep", "deep"),
        ("<p" * 50_000, ""), ("x&lt;b&gt;", "x<b>"),
    ],
)
def test_odd_pages(html, text):
    assert html_text.main_text(html) == text


STORY = "<h1>News</h1><p>The first part of a story, long enough.</p><p>And its second part, which is as long.</p>"


@pytest.mark.parametrize(
    "start,end",
    [
        ('<div class="content has-sidebar">', "</div>"), ('<div class="no-right-sidebar no-comments">', "</div>"),
        ('<div id="page" class="sidebar-left">', "</div>"), ('<form id="aspnetForm" action="/">', "</form>"),
        ('<div class="menu-open"><main>', "</main></div>"), ('<div class="comments-open"><article>', "</article></div>"),
    ],
)
def test_an_element_that_wraps_the_article_is_not_left_out(start, end):
    text = html_text.main_text(STORY)
    assert text.count("part") == 2
    beside = '<form>Search <input></form><div class="sidebar">Other stories</div>'
    assert html_text.main_text(f"<body>{start}{STORY}{beside}{end}</body>") == text


def test_comments_longer_than_the_article_are_left_out():
    # Made-up readers' comments.
    comments = '<article class="comment-body"><p>I read this twice and liked it a lot.</p></article>' * 10
    assert html_text.main_text(f'<div>{STORY}</div><div id="comments">{comments}</div>') == html_text.main_text(STORY)


@pytest.mark.parametrize(
    "html,text",
    [
        ("<main><h1>News</h1><article><p>One long part.<p>And more of it.</article></main>", "News|One long part.|And more of it."),
        ("<main><header><h1>News</h1></header><article><p>One long part.</article></main>", "News|One long part."),
        ("<article><p>One long part.<p>And more.<p>And more.</article><article><p>The end.</article>", "One long part.|And more.|And more.|The end."),
        ("<div>Bare <b>text</b> first.<div><p>One long part.<p>And more of it.</div>Bare text last.</div>", "Bare text first.|One long part.|And more of it.|Bare text last."),
        ("<div><a>Home</a> | <a>About</a><div><p>One long part.<p>And more of it.</div></div>", "One long part.|And more of it."),
    ],
)
def test_text_beside_the_densest_element_is_kept(html, text):
    assert html_text.main_text(html).split("\n\n") == text.split("|")


# Made-up comments, and a sidebar that is longer than the article.
COMMENT = "<p>I read this twice, and I liked every word of it a lot.</p>"


@pytest.mark.parametrize(
    "start,end",
    [
        ('<div style="overflow:hidden">', "</div>"), ('<div aria-hidden="false">', "</div>"), ('<div data-id="no hidden">', "</div>"),
        ("<article>", f'</article><div class="comments">{COMMENT * 30}</div>'),
        ("", f'<div class="comment-list">{COMMENT * 30}</div>'), ("", f'<div class="sidebar-right">{COMMENT * 30}</div>'),
        ("", f'<section id="comments">{f"<article>{COMMENT}</article>" * 30}</section>'), ("", '<div class="share-box">Tell all</div>'),
        ("<svg/>", ""), ('<svg class="x" />', "<svg><text>no</text></svg>"), ("</b>" * 100_000, "</div>" * 100_000),
        ("<p hidden>Not shown.</p>", '<div class="ads top">Buy now</div>'), ('<div class="widget">', "</div>"),
    ],
)
def test_the_article_is_found_whatever_stands_around_it(start, end):
    assert html_text.main_text(f"<body>{start}{STORY}{end}</body>") == html_text.main_text(STORY)


@pytest.mark.parametrize(
    "part", ['<p title="a hidden gem">One more thing.</p>', '<section class="market-share">One more thing.</section>', '<div class="ad-hoc"><p>One more thing.</div>']
)
def test_ordinary_attributes_mark_nothing(part):
    assert html_text.main_text(f"<article>{STORY}{part}</article>") == html_text.main_text(STORY) + "\n\nOne more thing."


def test_lists_and_tables_beside_the_densest_text_are_kept():
    part = "<p>A paragraph that is long enough to be dense.</p>"
    lists = "<ul><li>one<li>two</ul><table><tr><td>three</table>"
    page = f'<ul><li><a href="/">Home</a></ul><div>{part * 3}</div>{lists}<div>{part * 3}</div><div><a>x</a></div><ul><li><a>About us</a></ul>'
    text = html_text.main_text(page).split("\n\n")
    assert text[3:6] == ["one", "two", "three"] and len(text) == 9


def test_extracted_pages_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "old"), (2, None, None, None)], "page_id long, url string, html string, text string")
    got = html_text.extract_text(pages).orderBy("page_id")
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert [r.n_chars for r in got.collect()] == [len(html_text.main_text(PAGE)), 0]


def test_token_counts_match_the_tokenizer(make_docs):
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, True))
    texts = ["".join(RNG.choice("ab é中😀\n▁xx  the.") for _ in range(80)) for _ in range(200)]
    texts += [None, "", " ", "\n", FILLER, "antidisestablishmentarianism", FILLER.replace(" ", ""), "中文" * 5000]
    want = [len(tokenizer.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for t in texts]
    got = token_counts.count_tokens(make_docs(texts), vocabulary).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == want


def test_token_ties_and_unknown_characters():
    # Equal scores: the cut with the longest last piece wins. Unknown characters in a row are one token.
    pieces = [("a", -1.0), ("b", -1.0), ("ab", -2.0), ("bc", -2.0), ("c", -1.0), ("abc", -3.0), ("▁", -1.0)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    counter = token_counts.TokenCounter(pieces)
    for _ in range(300):
        text = "".join(RNG.choice("abcabcxy ") for _ in range(RNG.choice([12, 200])))
        assert counter.count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids), text


def test_a_long_text_without_spaces_takes_little_memory():
    counter = token_counts.TokenCounter([("a", -1.0), ("ab", -1.5)])
    text = "aab" * 100_000
    tracemalloc.start()
    assert counter.count(text) == 200_001 and counter.remembered.cache_info().currsize == 0
    assert tracemalloc.get_traced_memory()[1] < 5_000_000
    tracemalloc.stop()
