from dealflow.llm import html_text

LONG = "This is the main text of the page and it goes on for a while, so that it is clear to all who read it that the article is here."


def test_made_up_page():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><p>{LONG}</p></header><nav><ul><li><a href="/x">x</a></li></ul></nav><div class="ad">Buy it.</div>
    <article><header><h1>A   title &amp; more</h1></header><p><b>{LONG}<br>Two.<p>Short.</p><p><a href="/y">Read on at the other page</a></p>
    <p>1 &lt; 2</p><div id="cookie-notice"><p>{LONG}</p></div><p class="advert">{LONG}<p>Last&nbsp;one.</p></article>
    <section class="comments"><div><p>{LONG}</p></div></section><form>{LONG}</form><footer>&copy; me</footer></body></html>"""
    assert html_text.main_text(page).split("\n") == ["A title & more", f"{LONG} Two.", "Short.", "1 < 2", "Last one."]


def test_page_without_marks_and_short_neighbours():
    page = f"<div><a href=1>Home</a> <a href=2>News</a></div><div>{LONG}</div><div>Yes.</div><div>{LONG}</div><div><a>More</a></div>"
    assert html_text.main_text(page) == f"{LONG}\nYes.\n{LONG}"


def test_page_without_the_optional_end_of_its_head():
    for head in ("<head>", '<head id="share">'):
        assert html_text.main_text(f"<html>{head}<title>T</title><style>p {{}}</style><body><p>{LONG}</p></body></html>") == LONG


def test_layout_names_do_not_hide_the_article():
    for name in ("content no-sidebar", "post with-comments", "has-sidebar", "page--without-nav", "headline"):
        page = f'<body><nav>Menu</nav><div class="{name}"><p>{LONG}</p><p>Short.</p><div class="comment-list"><p>{LONG}</p></div></div></body>'
        assert html_text.main_text(page) == f"{LONG}\nShort."
    for name in ("sidebar", "content sidebar", "site-footer", "comments has-replies", "cookie-notice is-open"):
        assert html_text.main_text(f'<body><p>{LONG}</p><div class="{name}"><p>{LONG}</p></div></body>') == LONG


def test_languages_without_listed_stop_words():
    texts = {
        "Dutch": "Wie vandaag door onze stad loopt ziet overal nieuwe winkels waar vroeger fabrieken stonden, want sinds vorig jaar mogen "
                 "ondernemers hun zaak ook buiten het centrum openen zonder daarvoor eerst een vergunning aan te vragen.",
        "Russian": "Сегодня в нашем городе открылась новая библиотека, где каждый житель может бесплатно читать книги, слушать музыку, "
                   "смотреть старые фильмы и встречаться с друзьями после работы или учёбы почти каждый день недели.",
        "Japanese": "今日は市内に新しい図書館が開館しました。市民は誰でも無料で本を読んだり音楽を聴いたり古い映画を見たりすることができます。" * 3,
    }
    for text in texts.values():
        page = f"<body><ul><li><a href=1>Menu</a></li><li><a href=2>{text}</a></li></ul><div>{text}</div><div>2024</div><div>{text}</div><footer>{text}</footer></body>"
        assert html_text.main_text(page) == f"{text}\n2024\n{text}"


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "<p", "c"), (3, "<p>" * 50_000, "c"), (4, "<article>é<!-- x", "d"), (4, "<article>é<!-- x", "d")],
                                  "page_id long, html string, text string")
    got = html_text.extract(pages).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, ""), (2, ""), (3, ""), (3, ""), (4, "é"), (4, "é")]
    assert html_text.extract(pages.limit(0)).collect() == []
