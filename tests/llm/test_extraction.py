import random

import numpy as np
from pyspark.sql import functions as F

from quilha.llm import language, page_text, transcripts
from quilha.llm.language import UNKNOWN, fit_language, language_of
from quilha.llm.licenses import NOTICES, find_notices, seeds
from quilha.llm.page_text import extract_text, main_texts, repeated_words
from quilha.llm.transcripts import chat_text, fit_roles, parse_transcripts


def test_notices_with_errors():
    # Invented sentences with misspelt notices.
    text = "Foo CC-BY bar. Released undr the MIT licence! All rights  reserved; general public license, cc by-nc"
    words, found = find_notices(text)
    assert words == 18
    assert [(x["label"], x["first_word"], x["exact"]) for x in found] == [
        ("cc-by", 1, True), ("mit", 5, False), ("reserved", 9, True), ("gpl", 12, True), ("cc-by", 15, True),
    ]
    assert find_notices(None) == (0, []) and find_notices("success by design")[1] == []


def test_every_misspelling_within_the_bound_is_found():
    rng = random.Random(4)
    for notice in NOTICES:
        assert "".join(x for _, x in seeds(notice)) == notice.phrase
        for _ in range(20):
            letters = list(notice.phrase)
            for place in rng.sample([i for i, x in enumerate(letters) if x != " "], notice.errors):
                letters[place] = "x"
            found = find_notices(f"some text {''.join(letters)} and more")[1]
            assert notice.label in {x["label"] for x in found}, "".join(letters)


def test_pages_with_an_article():
    # Made-up page with every kind of part that is not article text.
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav>
    <div class="cookie-notice"><p>We use cookies</p></div><article><header>By me</header><h1>A &amp; B</h1>
    <p><b>One<br>two <i>th</i>ree<p>Four<script>var t="</p>x";</script><aside>See also<p>this</aside>
    <ul><li>a<li class=ad>buy<li>b</ul><div id="comments"><p>First!</p></div><form>Mail<input></form>
    <p>Last &lt;p&gt;</article><footer>&copy;</footer>"""
    assert main_texts([page, None, "", "plain  text"]) == [
        "A & B\n\nOne two three\n\nFour\n\na\n\nb\n\nLast <p>", "", "", "plain text",
    ]


def test_names_that_only_contain_a_boilerplate_word_hide_nothing():
    # Made-up page in the manner of a blog with code.
    page = """<div class="content has-sidebar"><article><h2 id="related-work">Related work</h2>
    <pre>x = 1 <span class="hljs-comment"># one</span></pre><h3 class="notice">Note</h3><div data-id="menu">Soup</div>
    <div class="search-trees">Trees</div><div class="row" id="comments">First!</div><ul class="social share"><li>Post</ul>
    <section role=complementary>More</section></article></div>"""
    assert main_texts([page]) == ["Related work\n\nx = 1 # one\n\nNote\n\nSoup\n\nTrees"]


def test_adverts_comments_and_titles():
    # Made-up page: comments are articles of their own, and the title stands in the article's header.
    story = """<header><nav>Up</nav><h1>The <i>title</i></h1><p>By me</p></header><p>Text <span class="ad">Buy!</span>goes on.</p>
    <p class="advert">Buy more!</p><div class="related-posts">Others</div><div class="share-buttons">Post</div>
    <div class="ad-slot">Buy</div><div class="post-header"><h2>Part two</h2></div><p>End."""
    wanted = "The title\n\nText goes on.\n\nPart two\n\nEnd."
    assert main_texts([f"<article>{story}</article>"]) == [wanted]
    page = """<div><p>Text.</p></div><article class="comment">First!</article><div class="comment-list"><article>Second!</article></div>"""
    assert main_texts([page]) == ["Text."]


def test_host_boilerplate_goes_where_no_article_is_marked(spark):
    # Invented pages: the same long menu and imprint around a text of each page's own.
    menu, imprint = " ".join(f"menu{i}" for i in range(9)), " ".join(f"legal{i}" for i in range(12))
    own = [" ".join(f"p{page}w{i}" for i in range(15)) for page in range(5)]
    rows = [(i, "http://Host.example/x", f"<div>{menu}</div><div>{x}</div><div>{imprint}</div>", "y") for i, x in enumerate(own)]
    rows += [(8, "http://other.example/", f"<div>{menu}</div>", "y"), (9, None, None, None)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert {r.page_id: r.text for r in found.collect()} == {**dict(enumerate(own)), 8: menu, 9: ""}


def test_host_boilerplate_goes_inside_articles(spark):
    # Invented pages: an offer without a telling name stands in every article, a quotation in the articles' own text.
    offer, quote = " ".join(f"offer{i}" for i in range(9)), " ".join(f"quote{i}" for i in range(9))
    own = [" ".join(f"p{page}w{i}" for i in range(15)) for page in range(4)]
    rows = [
        (i, "http://host.example/", f"<nav>Up</nav><article><div><p>{x}<p>{quote}</div><div class=x1><p>{offer}</div><p>End {i}</article>")
        for i, x in enumerate(own)
    ]
    # Versions of one page share their sections, and a menu that others mark is known on a page without markup.
    text, section = " ".join(f"long{i}" for i in range(30)), " ".join(f"section{i}" for i in range(9))
    rows += [
        (10 + i, "http://versions.example/", f"<div class=ad>{i}</div><article><h1>No. {i}</h1><p>{text}<div>{section}</div></article>")
        for i in range(4)
    ]
    menu = " ".join(f"menu{i}" for i in range(9))
    rows += [(20 + i, "http://mixed.example/", f"<nav>{menu}</nav><main>{x}</main>") for i, x in enumerate(own[:2])]
    rows += [(22, "http://mixed.example/", f"<div>{menu}</div><p>{own[2]}")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        **{i: f"{x}\n\n{quote}\n\nEnd {i}" for i, x in enumerate(own)},
        **{10 + i: f"No. {i}\n\n{text}\n\n{section}" for i in range(4)},
        **{20 + i: x for i, x in enumerate(own[:3])},
    }


def test_copies_of_a_page_are_no_boilerplate(spark):
    # Invented page without article markup, given three times and once more under another address.
    own = " ".join(f"word{i}" for i in range(20))
    rows = [(1, "http://host.example/a", f"<div>{own}</div><p>end</p>")] * 3 + [(2, "http://host.example/b", f"<p>{own}<p>end")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(i, f"{own}\n\nend") for i in (1, 1, 1, 2)]


def test_boilerplate_is_counted_over_a_whole_large_host(spark, monkeypatch):
    # Invented pages: one notice stands on three of 24 pages, another on two.
    monkeypatch.setattr(page_text, "PAGES_AT_ONCE", 2)
    three, two = (" ".join(f"{x}{i}" for i in range(10)) for x in ("three", "two"))
    own = [" ".join(f"p{page}w{i}" for i in range(12)) for page in range(24)]
    extra = {**dict.fromkeys((0, 1, 2), three), **dict.fromkeys((3, 4), two)}
    rows = [(i, "http://host.example/", f"<p>{x}<p>{extra.get(i, '')}") for i, x in enumerate(own)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"{x}\n\n{two}" if i in (3, 4) else x for i, x in enumerate(own)}


def test_repeated_words_match_brute_force():
    rng = np.random.default_rng(8)
    words, pages = rng.integers(0, 3, 400), np.sort(rng.integers(0, 9, 400))
    expected = np.zeros(400, dtype=bool)
    runs = {}
    for i in range(396):
        if pages[i] == pages[i + 4]:
            runs.setdefault(tuple(words[i : i + 5]), []).append(i)
    for starts in runs.values():
        if len({pages[i] for i in starts}) >= 3:
            for i in starts:
                expected[i : i + 5] = True
    assert (repeated_words(words, pages, 5, 3) == expected).all()


def test_languages_are_learned(spark):
    # Invented languages with letters of their own habits.
    rng = random.Random(3)
    parts = {"xx": ["tion", "the", "ing", "er"], "yy": ["ção", "ñu", "os", "ar"], "zz": ["sch", "keit", "ü", "ung"]}
    rows = [
        (i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randrange(20, 60))), lang)
        for i in range(450)
        for lang in [rng.choice(list(parts))]
    ]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    model = fit_language(docs.where("id < 300"))
    found = docs.where("id >= 300").select("lang", language_of(model).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) / len(found) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",)], "text string").select(language_of(model).alias("f"))
    assert {r.f.lang for r in odd.collect()} == {UNKNOWN}


def test_languages_with_short_texts_are_learned(spark):
    # Invented texts: all German ones are shorter than one stretch, all English ones longer.
    german = "der die das und nicht ist ein eine mit auf für sich wird auch nach über schön groß zeit jahr".split()
    english = "the of and to in that is was for with as his they at be this from have which world year".split()
    rng = random.Random(8)
    rows = []
    for i in range(600):
        lang, words, size = ("de", german, 6) if i % 2 else ("en", english, 90)
        rows.append((i, lang, " ".join(rng.choices(words, k=size))))
    docs = spark.createDataFrame(rows, "id int, lang string, text string")
    assert docs.where("lang = 'de'").selectExpr("max(octet_length(text)) AS most").first().most < language.STRETCH
    model = fit_language(docs.where("id < 400"))
    found = docs.where("id >= 400").select("lang", language_of(model).alias("f")).collect()
    for lang in ("de", "en"):
        assert np.mean([r.f.lang == lang for r in found if r.lang == lang]) > 0.95


def test_copies_cost_no_language_its_training_texts(spark, monkeypatch):
    # Invented texts: each of the large language stands in 50 copies.
    rows = [(f"{lang}{i} " + lang * 25, lang) for lang, n in (("aa", 40), ("bb", 30)) for i in range(n)]
    rows = [x for x in rows for _ in range(50 if x[1] == "aa" else 1)]
    seen = {}
    monkeypatch.setattr(language, "_train", lambda names, data, labels, *_: seen.update(data=data, labels=labels))
    language.fit_language(spark.createDataFrame(rows, "text string, lang string"), texts=20)
    texts = {(int(label), x.tobytes()) for x, label in zip(seen["data"], seen["labels"])}
    assert len(texts) == len(seen["data"]) == 20
    assert np.bincount(seen["labels"]).tolist() == [10, 10]


def test_roles_of_transcripts(spark):
    # Made-up chats.
    labelled = [
        (["User: hi there?", "Assistant: hello.", "more words here.", "User: thanks"],
         ["first-user", "first-assistant", "later-assistant", "first-user"]),
        (["System: be kind", "Human: what?", "and why?", "AI: because."],
         ["first-system", "first-user", "later-user", "first-assistant"]),
    ] * 5 + [(["x"], None), (None, None), (["x"], ["unknown"])]
    model = fit_roles(spark.createDataFrame(labelled, "lines array<string>, states array<string>"))
    chats = [("User: a <|b?\nQ2\nAssistant: c.\nd.",), (None,), ("  \n",)]
    parsed = parse_transcripts(spark.createDataFrame(chats, "text string"), model)
    found = parsed.select(chat_text(F.col("turns")).alias("c"))
    assert [r.c for r in found.collect()] == [
        "<|start|>user\na < |b?\nQ2<|end|>\n<|start|>assistant\nc.\nd.<|end|>", "", "",
    ]
    # Text before a colon goes only where it names a speaker.
    chats = ["User: run it\nAssistant: Error: file not found", "User: run it\nError: no file", "Ana: hi?\nAssistant: Ana: yes\nAna: ok"]
    for chat in chats:
        said = " ".join(t["text"] for t in transcripts.turns_of(model, chat))
        assert "Error:" in said or "Error:" not in chat
    assert transcripts.turns_of(model, chats[2])[0]["text"] == "hi?"
