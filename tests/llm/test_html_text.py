import time
from functools import cache
from random import Random

from tessera.llm.html_text import extract_text, induce, main_text, matches, outline, parse


def page(title, body, notice="Read our terms.", side="x"):
    return (f'<!DOCTYPE html><html><head><title>{title}</title><script>var a="</p>";</script></head><body>'
            f'<nav><ul><li><a href="/{side}">{side}</a><li>two</ul></nav><div class="ad big">buy {side}</div>'
            f'<p>{notice}</p><article><h1>{title}</h1>{body}<div id="comments"><p>nice {side}</p></div></article>'
            f'<footer>&copy; {side}</footer></body></html>')


def test_blocks_references_and_open_elements():
    html = page("A &amp; B", "<p><b>One\n  two<br><p>T&#104;ree <i>four</i>five</p><form>no</form>a &lt; b", notice="")
    assert main_text(html, None) == "A & B\nOne two\nThree fourfive\na < b"
    assert main_text("plain <b>text", None) == "plain text"
    assert main_text("<main><p>x<ul><li>y<li>z</ul></main>w", None) == "x\ny\nz"
    assert main_text(None, None) == main_text("", None) == main_text("<!-- open", None) == ""
    assert main_text("<div>" * 5000 + "deep", None) == "deep"
    assert main_text("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> and <object>a chart</object>", None) == "so x=2 and a chart"


def test_names_do_not_set_the_article_aside():
    for html in ('<body class="has-sidebar"><p>text</p>', '<body class="sidebar"><p>text</p>',
                 '<article class="post comments-open"><p>text</p></article>',
                 '<div class="content search-results"><p>text</p></div>', '<form><main><p>text</main></form>',
                 '<div class="widget"><article>text</article></div>'):
        assert main_text(html, None) == "text"
    comments = '<div class="big comments"><article>first!</article></div><p class="site-footer">imprint</p>'
    assert main_text("<article>a text</article>" + comments, None) == "a text"
    assert main_text("<div>a longer text</div>" + comments, None) == "a longer text"


def test_constant_texts_are_template_and_copies_prove_nothing():
    pages = [page(f"t{i}", f"<p>a body that is number {i}</p>" * (i + 1), side=str(i)) for i in range(5)]
    template = induce([outline(parse(p)) for p in pages])
    assert main_text(pages[1], template) == "t1\na body that is number 1\na body that is number 1"
    assert induce([outline(parse(p)) for p in pages[:3]]) is None
    assert induce([outline(parse(pages[0]))] * 5) is None


def test_what_recurs_inside_an_article_stays():
    pages = [page("daily", f"<h2>Ingredients</h2><p>Read the <b>News</b> of day {i} now</p>") for i in range(6)]
    template = induce([outline(parse(p)) for p in pages])
    assert main_text(pages[1], template) == "daily\nIngredients\nRead the News of day 1 now"


def test_only_the_place_that_recurs_is_template():
    pages = [f"<div>News</div><p>Read the <b>{'News' if i == 1 else i}</b> of day {i} now</p>" for i in range(6)]
    template = induce([outline(parse(p)) for p in pages])
    assert main_text(pages[1], template).endswith("News of day 1 now") and "\n" not in main_text(pages[1], template)


def test_main_part_teasers_and_site_heads():
    text = "<p>the long text of this page</p>"
    assert main_text(f"<main>{text}<article>a teaser</article></main>", None) == "the long text of this page\na teaser"
    assert main_text(f"<header><h1>The Site</h1></header>{text}", None) == "the long text of this page"
    assert main_text(f'<div class="header">The Site</div>{text}', None) == "the long text of this page"
    assert main_text(f"<article><header><h1>Title</h1></header>{text}</article>", None) == "Title\nthe long text of this page"


def test_alignment_equals_brute_force():
    rng = Random(4)

    def tree(depth):
        if not depth or rng.random() < 0.3:
            return [rng.randrange(3), 1]
        return [rng.choice("ab"), *(tree(depth - 1) for _ in range(rng.randrange(4)))]

    @cache
    def best(a, b):
        """The most aligned nodes of two trees, by trying to leave out every child."""
        if isinstance(a[0], int) or isinstance(b[0], int):
            return 1 + (a[0] == b[0]) if isinstance(a[0], int) and isinstance(b[0], int) else 0
        return 1 + row(a[1:], b[1:]) if a[0] == b[0] else 0

    @cache
    def row(a, b):
        if not a or not b:
            return 0
        return max(row(a[1:], b), row(a, b[1:]), best(a[0], b[0]) + row(a[1:], b[1:]))

    def fixed(t):
        return tuple(fixed(c) if isinstance(c, list) else c for c in t)

    def weight(pairs):
        assert all(isinstance(x[0], int) and isinstance(y[0], int) for x, y in pairs)
        return sum(1 + (x[0] == y[0]) for x, y in pairs)

    for _ in range(200):
        one, two = (["a", *(tree(2) for _ in range(3))] for _ in range(2))
        assert weight(matches(one, two)) <= best(fixed(one), fixed(two))
        one, two = (["a", *([rng.randrange(4), 1] for _ in range(6))] for _ in range(2))
        assert 1 + weight(matches(one, two)) == best(fixed(one), fixed(two))


def test_long_lists_are_aligned_like_short_ones():
    for n in (5, 99, 150, 1000):
        one, two = (outline(parse("<ul>" + "".join(f"<li><b>{name} {i}</b> item {i}" for i in range(n)))) for name in "xy")
        assert sum(a[0] == b[0] for a, b in matches(one, two)) == n and len(matches(one, two)) == 2 * n


def test_long_lists_and_broken_tags_take_little_time():
    start = time.process_time()
    long = [outline(parse("<ul>" + "".join(f"<li><b>{i * k}</b> item" for i in range(5000)))) for k in (1, 1, 3)]
    assert len(matches(long[0], long[1])) == 10000 and len(matches(long[0], long[2])) >= 5000 / 3
    assert main_text("<a " * 100_000, None).startswith("<a <a")
    assert main_text("<p>x</p>" + '<a "' * 100_000 + ">", None) == "x"
    assert time.process_time() - start < 20


def test_template_may_be_most_of_the_text():
    menu = "".join(f"<div>menu entry number {i}</div>" for i in range(30))
    pages = [f"<body>{menu}<p>short {i}</p><div>all rights reserved</div>" for i in range(5)]
    template = induce([outline(parse(p)) for p in pages])
    assert [main_text(p, template) for p in pages] == [f"short {i}" for i in range(5)]


def test_pages_of_a_host(spark):
    rows = [(i, f"http://H.example/{i}", page(f"t{i}", f"<p>text {i} {'and more ' * i}</p>"), 1) for i in range(40)]
    rows += [(50, None, "<p>x</p>", 1), (51, "http://h.example/a", None, 1), (52, "nothing", "", None), (3, *rows[3][1:])]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    got = [(r.page_id, r.text) for r in extract_text(df, "page_id").collect()]
    want = [(i, f"t{i}\ntext {i} {'and more ' * i}".strip()) for i in [*range(40), 3]] + [(50, "x"), (51, ""), (52, "")]
    assert sorted(got) == sorted(want)
    assert extract_text(df.limit(0), "page_id").count() == 0


def test_two_layouts_and_a_notice_that_some_pages_lack(spark):
    def html(i):
        menu = "".join(f"<div>{'shop' if i % 2 else 'news'} entry {j}</div>" for j in range(6))
        return f"<body>{menu}{'<p>we moved</p>' if i % 5 else ''}<p>text {i}</p><p>more {i}</p>"

    df = spark.createDataFrame([(i, "http://h.example/", html(i)) for i in range(200)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(df, "page_id").collect()} == {i: f"text {i}\nmore {i}" for i in range(200)}
