"""Main text of hand-made pages, and embedding links against all pairs."""

import numpy as np
from pyspark.sql import functions as F

from strata.llm.embedding_links import embedding_links
from strata.llm.main_text import extract_main_text, main_text
from tests.llm.rows import sortable

PARAGRAPH = "The old mill by the river was built long before the town had a bridge, and nobody remembers who paid for it. "
# A made-up page with every kind of furniture around its article.
PAGE = f"""<!DOCTYPE html><html><head><title>Mill</title><style>p {{}}</style><script>var x = "<p>no</p>";</script></head><body class="has-sidebar">
<header><a href="/">Home</a> Daily news for everyone in the valley and beyond</header>
<nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for you and for our partners everywhere.</div>
<article><header><h1>The  mill &amp; its &eacute;t&eacute;</h1></header><p>{PARAGRAPH}<b>Bold</b>ly<br>said.</p>
<div class="ad">Buy one lamp today and get another lamp for half the price in our shop.</div><p>Yes.</p><p>{PARAGRAPH}</p>
<form>Send us your e-mail address to get news about mills every single week of the year</form></article>
<section id="comments"><article><p>{PARAGRAPH} I was there and I do not believe a word of this.</p></article></section>
<aside>{PARAGRAPH}</aside><footer>&copy; Valley News, all rights reserved, since a very long time ago</footer></body></html>"""


def test_main_text():
    sentence = PARAGRAPH.strip()
    assert main_text(PAGE) == f"The mill & its été\n{sentence} Boldly said.\nYes.\n{sentence}"
    assert main_text(f"<div><p>{PARAGRAPH * 2}</p><p>{PARAGRAPH * 2}</p></div>").count("\n") == 1
    assert [main_text(p) for p in (None, "", "<", "<p", "<!-- open", "<script>x", "<p></p>")] == [""] * 7


def test_only_skipped_elements_are_skipped():
    # made-up articles with markup whose names begin like skipped elements, or that is empty
    sentence = PARAGRAPH.strip()
    for odd in ("<svg-icon>", "<svg-icon></svg-icon>", "<select-box>", "<svg/>", '<svg width="1" />', "<!-->", "<!--->", "<!-- a --!>", "<titles>", "<svg><path/></svg>",
                "<script>x</script >", "<style>p {}</style\n>"):
        assert main_text(f"<article><p>{PARAGRAPH}</p>{odd}<p>{PARAGRAPH}</p></article>") == f"{sentence}\n{sentence}", odd
    assert main_text(f"<article><p>{PARAGRAPH}<svg-icon name=x></svg-icon>{PARAGRAPH}</p></article>") == f"{sentence} {sentence}"


def test_a_name_or_an_open_anchor_does_not_condemn_a_page():
    # made-up pages without an article element
    text = "\n".join([PARAGRAPH.strip()] * 4)
    body = f"<p>{PARAGRAPH}</p>" * 4
    menu = '<div class="sidebar"><a href="/a">News</a> <a href="/b">Sport</a><p>Buy one lamp today and get another lamp for half the price.</p></div>'
    for names in ('class="has-sidebar"', 'class="post comments-open"', 'id="promo-page"'):
        assert main_text(f'<div id="content" {names}>{body}{menu}</div>') == text
    assert main_text(f'<div><a name="top">{body}</div>') == text
    assert main_text(f'<div><p><a href="/top">Top{body}<p><a href="/x">Next</a></p></div>') == text
    assert main_text(f'<div>{body}<a href="/x"><h3>Another mill</h3><p>{PARAGRAPH}</p></a></div>') == text
    assert main_text(f'<div class="has-sidebar">{body}</div><div class="comments"><div class="ad">{body}</div>{body}</div>') == text


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (None, "v", "")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(3))).collect()
    assert sortable((r.page_id, r.url, r.n_chars == len(r.text), bool(r.text)) for r in got) == sortable(
        [(1, "u", True, True), (1, "u", True, True), (2, None, True, False), (None, "v", True, False)])


def test_embedding_links(spark):
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(40, 24))
    vectors = [c + rnd.normal(size=24) * s for c in centres for s in rnd.uniform(0, 0.4, 12)]
    vectors += [vectors[0], vectors[0], vectors[0] * 3, np.zeros(24)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(900, None), (901, []), (902, [float("nan")] * 24), (903, [float("inf")] * 24), (904, [None, *[1.0] * 23]), (905, [1.0, 2.0]), (5, rows[5][1]),
             (None, rows[6][1])]
    valid = {k: np.array(v, float) for k, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {k: {j for j, w in valid.items() if j != k and len(w) == len(v) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.95} for k, v in valid.items()}
    component = {}
    for k in valid:
        if k not in component:
            group, todo = set(), [k]
            while todo:
                x = todo.pop()
                if x not in group:
                    group.add(x)
                    todo += links[x]
            component |= dict.fromkeys(group, min((rows[x][0] for x in group if rows[x][0] is not None), default=None))
    expected = [(i, len(links.get(k, ())), component.get(k, i)) for k, (i, _) in enumerate(rows)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("name", F.lit(1)).repartition(3)
    for block in (2000, 5):
        got = embedding_links(table, block=block).collect()
        assert sortable((r.vec_id, r.n_links, r.component_id) for r in got) == sortable(expected)
    assert embedding_links(table.limit(0)).count() == 0
