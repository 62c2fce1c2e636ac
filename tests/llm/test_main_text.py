"""Main text of made-up pages."""

import time

import pytest

from orrery.llm import main_text

SITE = (
    "<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><a href=/>Home</a></nav>"
    '<div class="cookie-notice">We use cookies</div><div class="story s{n}"><h2>Title &amp; more</h2><p>{body}<ul><li>one<li>two</ul>'
    '<form><input>Sign up</form></div><aside>Popular {long}</aside><section id="comments"><p>Reader: {long}</p></section><footer>&copy; x</footer>'
)


def page(n, body, long=""):
    return SITE.replace("{n}", str(n)).replace("{body}", body).replace("{long}", long)


def texts(spark, rows):
    return {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, path string")).collect()}


def test_template_is_left_out_and_host_path_wins(spark):
    rows = [(i, f"http://A.org/{i}", page(i, f"Body  of\n page <b>{i}</b> " * 5), "x") for i in range(4)]
    # Its longest container is another one, yet the host's pages agree on where the story is.
    rows.append((9, "http://a.org/9", page(9, "Short.") + "<div class=archive><p>" + "old text " * 60 + "</p></div>", "x"))
    found = texts(spark, rows)
    assert found[1] == "Title & more\n" + " ".join(["Body of page 1"] * 5) + "\none\ntwo"
    assert found[9] == "Title & more\nShort.\none\ntwo"


def test_odd_pages(spark):
    rows = [
        (1, None, None, "x"),
        (2, "no scheme", "", "x"),
        (3, "http://b.org", "plain text only", "x"),
        (4, "http://c.org", "<script>var t='</p>';</script><article><p><b>First<br><p>Second &lt;tag&gt; &eacute;</article>", "x"),
        (5, "http://d.org", "<article><p>" + "long words " * 50_000 + "</p><!-- <p>never</p> -->", "x"),
        (6, "http://e.org", "<nav>menu</nav>", "x"),
        (6, "http://e.org", "<nav>menu</nav>", "x"),
    ]
    found = texts(spark, rows)
    assert found[1] == found[2] == found[6] == ""
    assert found[3] == "plain text only"
    assert found[4] == "First\nSecond <tag> é"
    assert found[5] == " ".join(["long words"] * 50_000)
    assert texts(spark, []) == {}


def alone(source):
    return main_text.Page(source).text(None)


BODY = "<p>" + "Some words of the story. " * 8 + "</p>"
STORY = ("Some words of the story. " * 8).strip()


@pytest.mark.parametrize("classes", ["page no-sidebar", "post comments-open", "has-share content", "layout sidebar-right"])
def test_wrappers_that_name_other_parts_are_kept(classes):
    assert alone(f'<body><div class="{classes}"><div class=text>{BODY}</div></div>') == STORY


def test_marked_wrapper_of_the_whole_page_is_kept():
    assert alone(f"<body><div class=widget><h1>Title</h1>{BODY}</div><p>Other") == "Title\n" + STORY
    assert alone(f"<body><div class=post>{BODY}</div><div class=comments><p>{'long reply ' * 90}</div>") == STORY


def test_title_and_introduction_beside_the_body():
    page = f"<body><div id=story><h1>Title</h1><p>Introduction.</p><div class=text>{BODY}{BODY}</div><p><a href=/>More stories</a></p></div><p>Imprint"
    assert alone(page) == f"Title\nIntroduction.\n{STORY}\n{STORY}"
    assert alone(f"<body><h1>Title</h1><div>{BODY}</div><p>Imprint") == "Title\n" + STORY


def test_only_line_breaks_part_words():
    assert alone("<article><p>super<wbr>cali<img src=x>fragil<br>istic a<b>b</b>c") == "supercalifragil istic abc"


def test_each_template_of_a_host(spark):
    teaser = "<body><div class=story><p>Read this today.</p></div>"
    rows = [(i, "http://a.org/x", f"<body><div class=story>{BODY}</div>", "") for i in range(8)]
    rows += [(i, "http://a.org/y", f"{teaser}<div class=report>{BODY}</div>", "") for i in range(8, 12)]
    assert set(texts(spark, rows).values()) == {STORY}


@pytest.mark.parametrize("piece", ["<a ", "<a>", "<div>", "<b>", "</i>", "<div class=x><b>", "<a title='", '<p x="', "<!--", "<", "<li><b></p>", "<b><div></b>", "<h1>", "<!"])
def test_broken_pages_take_little_time(piece):
    start = time.process_time()
    alone(f"<article>{BODY}" + piece * (200_000 // len(piece)))
    assert time.process_time() - start < 2
