"""Secrets, quality rules, toxicity and page text on small made-up rows."""

import random
import re
import time

import numpy as np
import pytest

from careops.llm import html, quality, secrets, toxicity
from careops.llm.html import blocks, extract_text

# Made up for the tests; none of these is a real credential.
HEX = "0123456789abcdef" * 2
KEY = "AKIA" + "ABCD1234" * 2


def kinds(text):
    return [(s.kind, text[s.value_start:s.value_end]) for s in secrets.find_secrets(text)]


@pytest.mark.parametrize("text, expected", [
    ("", []), ("the token is here: ok", []), ("password: hunter", [("assign", "hunter")]), ("secret=short", []),
    ("token=token:abcdef", [("named", "token:abcdef")]), (f'API_KEY = "{HEX}"', [("assign", HEX), ("hex", HEX)]), (f"x {KEY} y", [("access", KEY)]),
    (f"x {KEY[:18]}", []), ("ſecret=abcdefgh", []),
    ('K = "q8Zr-77xTbP2wLm"\ndb_passphrase = K', [("named", "q8Zr-77xTbP2wLm")]),
    ("private_key: 'aX9-kk2' + 'PPz71_bQ'", [("named", "aX9-kk2"), ("named", "PPz71_bQ")]),
    ("service.part" * 20 + ".passphrase = 'q8Zr-77xTbP2wLm'", [("named", "q8Zr-77xTbP2wLm")]),
    ("file_path = '/var/lib/App1/data-2'", []), ("passphrase = 'example-Value-1'", []),
])
def test_secrets(text, expected):
    assert kinds(text) == expected


# Declarations and values are made up for the tests.
@pytest.mark.parametrize("declaration", [
    'db_password: str = {}', 'apiKey: string = {}', "private apiKey:string={};", 'val apiKey: String? = {}', 'let authToken: String = {}',
    "const API_KEY: &'static str = {};", 'secret: Optional[str] = {}', 'token: string | undefined = {}', 'api_key: Dict[str, List[str]] = {}'])
def test_typed_declarations_lose_the_literal_and_keep_the_type(declaration):
    text = declaration.format('"q8Zr-77xTbP2wLm"')
    assert secrets.redact(text) == declaration.format('"[SECRET]"')
    fixed = [m.span() for m in secrets.ASSIGN.finditer(text) if len(m[2]) >= 6]
    assert [(s.start, s.end) for s in secrets.find_secrets(text) if s.kind == "assign"] == fixed


def test_words_that_are_no_type_stay_secret():
    assert secrets.redact('password: swordfish | user = "bob"') == 'password: [SECRET] | user = "bob"'
    assert secrets.redact('password: swordfish = "bob"') == 'password: [SECRET] = "bob"'


@pytest.mark.parametrize("text", ['def user(token: str = Depends(get_token)):', 'apiKey: string = process.env.API_KEY', 'token: string = ""'])
def test_typed_declarations_without_a_literal_stay(text):
    assert secrets.redact(text) == text


def test_redaction_keeps_names_and_other_columns(spark):
    rows = [(1, f"a token = \"{HEX}\" b", 99, "x"), (2, None, None, None), (3, "clean", 5, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    out = sorted(map(tuple, secrets.redact_documents(docs).collect()))
    assert out == [(1, 'a token = "[SECRET]" b', 22, "x"), (2, None, None, None), (3, "clean", 5, "y")]
    assert secrets.scan_documents(docs).where("n_hex = 1 and n_assign = 1").count() == 1


def test_repeated_words_equal_a_plain_count():
    rnd = random.Random(2)
    for _ in range(200):
        words = [rnd.choice([b"a", b"b", b"c"]) for _ in range(rnd.randint(0, 60))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert quality.repeated_words(words) == len(covered)


def test_host_record_decides_on_soft_rules(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    noisy = " ".join(f"word{i} #" for i in range(40))
    rows = [(i, noisy if i % 3 == 0 else clean, "noisy") for i in range(300)]
    rows += [(1000 + i, noisy if i == 0 else clean, "tidy") for i in range(3000)]
    rows += [(9000, None, None), (9001, "few words", "tidy"), (9002, clean, None), (9003, "again and again we say " * 9, "tidy")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, n_words int")
    kept = {r.doc_id: r.kept for r in quality.judge_documents(docs).collect()}
    assert not kept[0] and kept[1] and kept[1000] and kept[9002]
    assert not (kept[9000] or kept[9001] or kept[9003])
    left = quality.keep_good_documents(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, k in kept.items() if k}
    assert quality.judge_documents(docs.limit(0)).count() == quality.keep_good_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("clause, pattern", [
    ("you are an idiot", "aimed"), ("he is not an idiot", "denied"), ('they called him an "idiot"', "reported"),
    ("I will hurt you", "act"), ("such trash", "insult"), ("a fine day", None), ("", None)])
def test_clause_patterns(clause, pattern):
    assert toxicity.ClauseReader().pattern(clause) == pattern


def test_unknown_insults_are_learned_and_hold_on_unseen_documents(spark):
    rnd = random.Random(6)
    words = ["".join(rnd.choices("aeioumnrst", k=rnd.randint(2, 9))) for _ in range(3000)]
    rows, labels = [], []
    for i in range(1200):
        text, toxic = rnd.choices(words, k=60), int(i % 6 == 0)
        if toxic:  # an invented insult with changing endings
            text[rnd.randrange(60)] = "zworb" + rnd.choice(["el", "ig", "en"])
        rows.append((i, " ".join(text), "clash"))
        labels.append((i, toxic))
    rows += [(None, "you idiot", None), (5000, None, None), (5001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    scores = toxicity.score_documents(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    truth = dict(labels)
    held_out = [r for r in scores if r.held_out and r.doc_id in truth]
    assert held_out and all(r.predicted == truth[r.doc_id] for r in held_out)
    assert all(0 <= r.score <= 1 for r in scores) and len(scores) == len(rows)
    unlabelled = toxicity.score_documents(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.predicted for r in unlabelled.where("doc_id is null").collect()] == [1]


def test_blocks_follow_the_page_structure():
    page = ('<body><header>Top</header><div class="cookie-notice">ok?</div><article><h1>T &amp; t</h1><p>a<b>b</b> c<br>d<p>e '
            '<span class="ad">buy <i>now</i></span> f<form>x<input></form><section id=comments><p>bad</section>'
            '<script>var a="</article>"</script>g</p></article><footer>End')
    assert " ".join(t for place, t in blocks(page) if place == "content") == "T & t ab c d e f g"


@pytest.mark.parametrize("page, expected", [
    ('<body class="has-sidebar"><nav>menu</nav><article>own text</article>', "own text"),
    ('<div>some open text</div><div class="layout with-sidebar"><article>own text</article><div class="sidebar">x</div></div>', "own text"),
    ('<div id="sidebar-left"><div>a menu in a plain element</div><main class="menu">own text</main></div>', "own text"),
    ('<div class="login"><article class="post tag-social">own text<p class="share">x</p></article></div>', "own text"),
    ('<article>own text</article><div id="comments"><article>I agree</article></div>', "own text"),
    ('<article><p class="ad">Buy now<p>Real text one.<p>Real text two.</article>', "Real text one. Real text two."),
    ('<article><ul><li class="share">Mail<li>one<ul><li>two</ul></ul><table><tr class=ad><td>x<tr><td>three</table></article>', "one two three"),
    ('<article><h2 id="related-work">Related work</h2><h2 id="comments">Comments</h2>text</article>', "Related work Comments text"),
    ('<article><section id="search-algorithms">a</section><div class="social-security">b</div><div class="share-buttons">x</div></article>', "a b"),
    ('<article><p data-id="share">kept</p><p data-x="a" id="share">x</p>end<!-- not > closed', "kept end"),
    ('<article>1 < 2 <b title="a > b">bold</b> end</article><script>not > closed', "1 < 2 bold end"),
    ('<article>text <a href="x', "text"),
    ('<p>own text without a mark</p><div class="related"><article>another</article></div>', ""),
])
def test_names_on_the_layout_do_not_hide_the_article(page, expected):
    assert " ".join(t for place, t in blocks(page) if place == "content") == expected


@pytest.mark.parametrize("broken", ["<a ", "<a '", '<a "', "<!--", "<!-- >", "<script ", "<p class=ad>", "<", "<div>"])
@pytest.mark.parametrize("end", ["", ">", "'>", '">'])
def test_broken_tags_take_time_in_proportion(broken, end):
    started = time.process_time()
    blocks("<article>text" + broken * (300_000 // len(broken)) + end)
    assert time.process_time() - started < 3


def test_unmarked_pages_lose_what_their_host_repeats(spark):
    menu = "home news sport weather travel about us contact"
    rows = [(i, f"https://a.example/{i}", f"<body><div>{menu}</div><div>{i} story {i} has its own words</div>") for i in range(4)]
    rows += [(10, "https://b.example/", f"<div>{menu}</div>"), (11, None, None), (12, "x", ""),
             (13, "https://a.example/q", f"<div>{menu}</div><article>quotes {menu}</article>")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, text int")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages).collect()}
    assert found[2] == ("2 story 2 has its own words", 27)
    assert found[10][0] == menu and found[13][0] == f"quotes {menu}"
    assert found[11] == found[12] == ("", 0)
    assert not re.search("[<>]", "".join(t for t, _ in found.values()))
    assert extract_text(pages.limit(0)).count() == 0


def test_copied_pages_and_shared_phrases_keep_their_text(spark):
    menu, phrase = "home news sport weather travel about us contact", "as the old saying goes all is well that ends well"
    story = "one long story that was stored under several addresses of its host"
    rows = [(i, f"https://copy.example/?from={i}", f"<div>{story}</div><nav>{i}</nav>") for i in range(5)]
    rows += [(100 + i, f"https://large.example/{i}", f"<div>{menu}</div><div>{i} begins {phrase if i % 20 == 0 else i} and ends</div>")
             for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert {found[i] for i in range(5)} == {story}
    assert found[100] == f"0 begins {phrase} and ends" and found[101] == "1 begins 1 and ends"


def test_suffix_array_equals_sorted_suffixes():
    rnd = random.Random(8)
    for _ in range(100):
        sizes = [rnd.randint(0, 40) for _ in range(rnd.randint(1, 5))]
        words = np.array([rnd.randint(0, 1) for _ in range(sum(sizes))], np.int32)
        ends = np.repeat(np.cumsum(sizes), sizes)
        starts, rank = html.suffix_array(words, ends)
        begins = {i: tuple(words[i:i + html.RUN]) for i in range(len(words)) if i + html.RUN <= ends[i]}
        assert starts.tolist() == sorted(begins, key=begins.get)
        assert [a == b for a, b in zip(rank, rank[1:])] == [begins[a] == begins[b] for a, b in zip(starts, starts[1:])]


def test_what_articles_share_is_no_boilerplate_on_unmarked_pages(spark):
    menu, phrase = "home news sport weather travel about us contact", "and that is how the old bakers always did it"
    rows = [(i, f"https://a.example/{i}", f"<nav>{menu}</nav><article>{i} {phrase}</article>") for i in range(9)]
    rows += [(i, f"https://a.example/{i}", f"<div>{menu}</div><p>{i} {phrase}</p>") for i in range(9, 13)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{i} {phrase}" for i in range(13)}


def test_large_host_is_spread_over_several_arrays(spark, monkeypatch):
    monkeypatch.setattr(html, "ARRAY_CHARS", 4000)
    menu = "home news sport weather travel about us contact"
    rows = [(i, f"https://a.example/{i}", f"<div>{menu}</div><p>{i} has its own words</p>") for i in range(200)]
    # A few pages without an article among many that have one.
    rows += [(i, f"https://b.example/{i}", f"<article>{i} has its own words</article>") for i in range(200, 600)]
    rows += [(i, f"https://b.example/{i}", f"<div>{menu}</div><p>{i} has its own words</p>") for i in range(600, 605)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{i} has its own words" for i in range(605)}
