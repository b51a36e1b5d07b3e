"""URL rules and templates, and the main text of invented pages."""

import random

from kilowatch.llm import url_filter
from kilowatch.llm.main_text import extract_main_text, fill
from kilowatch.llm.queries import CRAWL_RULES
from kilowatch.llm.url_filter import judge_urls

PAGES = "page_id bigint, url string, html string, host string, text string"


def judged(spark, urls, labels=(), rules=CRAWL_RULES, **options):
    pages = spark.createDataFrame([(i, u, None, "x", "x") for i, u in enumerate(urls)], PAGES)
    labels = spark.createDataFrame(list(labels), "page_id bigint, bad int")
    return {r.page_id: r for r in judge_urls(pages, rules, labels, **options).collect()}


def test_hosts_paths_and_rules(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("www.example.com/en/1", "", "", None, "allow"),
        ("http://", "", "", None, "allow"),
        ("HTTP://WWW.Example.COM/en/1?x=/fr/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/1#a", "m.example.com", "/en/1", "example.com/en/", "block"),
        ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
        ("http://a.net/es/://b/", "a.net", "/es/://b/", "net/es/", "block"),
        ("http://a.net/ES/1", "a.net", "/ES/1", None, "allow"),
        ("ÄÖ://É.net/fr/\n1", "É.net", "/fr/\n1", "net/fr/", "block"),
    ]
    got = judged(spark, [c[0] for c in cases])
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(got.items())] == [c[1:] for c in cases]
    assert judged(spark, []) == {}


def test_templates_are_merged_and_rejected_by_purity(spark):
    urls = [f"http://a.org/{kind}/{n}" for kind in ("news", "blog", "spam") for n in range(60)]
    urls += [f"http://b.org/spam/{n}" for n in range(60)]
    labels = [(i, int(i // 60 == 2)) for i in range(0, 180, 2)] + [(1, None), (None, 1)]
    got = judged(spark, urls, labels)
    assert {r.template for i, r in got.items() if i < 120} == {"/blog|news/*"}
    assert {(r.template, r.verdict) for i, r in got.items() if 120 <= i < 180} == {("/spam/*", "block")}
    # Nothing is known about the other host.
    assert {r.verdict for i, r in got.items() if i < 120 or i >= 180} == {"allow"}


def test_a_bad_section_among_many_is_blocked(spark):
    urls = [f"http://a.org/s{n % 60}/{n}" for n in range(60 * 20)]
    got = judged(spark, urls, [(i, int(i % 60 == 7)) for i in range(len(urls))])
    assert {i % 60 for i, r in got.items() if r.verdict == "block"} == {7}
    assert {r.template for i, r in got.items() if i % 60 == 7} == {"/s7/*"}
    assert {r.template for i, r in got.items() if i % 60 != 7} == {"/*/*"}


def test_deep_directories_are_told_apart(spark):
    urls = [f"http://a.org/2024//05/12/x/{('news', 'spam')[n % 2]}/{n}" for n in range(120)]
    got = judged(spark, urls, [(i, i % 2) for i in range(len(urls))])
    assert {(i % 2, r.template, r.verdict) for i, r in got.items()} == {
        (0, "/2024/05/12/x/news/*", "allow"), (1, "/2024/05/12/x/spam/*", "block")}


def test_long_paths_end_where_labels_do(spark, monkeypatch):
    """A crawler trap adds no rounds."""
    rounds = []
    branches = url_filter._branches
    monkeypatch.setattr(url_filter, "_branches", lambda *a: rounds.append(1) or branches(*a))
    urls = [f"http://a.org/{('news', 'spam')[n % 2]}/{n}" for n in range(80)]
    urls += ["http://a.org/" + "/".join(f"{n}x{i}" for i in range(500)) for n in range(5)]
    got = judged(spark, urls, [(i, i % 2) for i in range(80)] + [(i, 0) for i in range(80, 85)])
    assert len(rounds) <= 2
    assert {r.verdict for i, r in got.items() if i >= 80 or i % 2 == 0} == {"allow"}
    assert {r.verdict for i, r in got.items() if i < 80 and i % 2} == {"block"}


def page(rng, body, n=3):
    """An invented page and its article."""
    blocks = [" ".join("w%d" % rng.randrange(9999) for _ in range(30)) for _ in range(n)]
    n = rng.randrange(10**6)
    return body.format(n=n, blocks="".join(f"<p>{b}" for b in blocks)), f"Head {n} & line {' '.join(blocks)}"


LAYOUTS = {
    "article.org": (
        "<html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
        "<nav><ul><li><a href=/{n}>menu {n}</a></ul></nav><!-- <p>x --><div class='ad'>buy {n}</div>"
        "<article><h1>Head {n} &amp; <b>l</b>ine</h1>{blocks}<p>Subscribe now!</p><form>mail {n}</form>"
        "<div class='comments'><p>nice {n}</p></div></article><footer>&copy; {n}</footer></body></html>"),
    "divs.org": (
        "<body><div id=top-menu><a href=x>{n}</a></div><div class=sidebar>{n}<div>also {n}</div></div>"
        "<div class='cookie-notice'>We use cookies</div><div class=\"content\"><h2>Head&nbsp;\n {n} &#38; line</h2>{blocks}</div>"
        "<div class='reader-comments'>first! {n} {n} {n}</div>"),
    "wrapped.org": (
        "<html><body class='has-sidebar fixed-header'><header>Site {n}</header><div id=page class=layout-with-sidebar>"
        "<main class=related><section><h1>Head {n} &amp; line</h1>{blocks}</section></main>"
        "<aside>{n} more</aside><div class='siteFooter footerNav'>{n}</div></div>"),
}


def test_main_text_of_different_layouts(spark):
    rng = random.Random(6)
    rows, want = [], {}
    for host, body in LAYOUTS.items():
        for _ in range(30):
            html, text = page(rng, body)
            want[len(rows)] = text
            rows.append((len(rows), f"https://{host}/{len(rows)}", html, "x", "x"))
    odd = [None, "", "plain & simple", "<p>a<p>b", "<article>only <i>o</i>ne</article><p>rest", "<a <b", "< 3 &lt;b&gt;"]
    wanted = ["", "", "plain & simple", "a b", "only one", "", "< 3 <b>"]
    for html, text in zip(odd, wanted):
        want[len(rows)] = text
        rows.append((len(rows), None if html is None else f"http://h{len(rows)}.com/", html, "x", "x"))
    pages = spark.createDataFrame(rows, PAGES)
    got = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert {i: r.text for i, r in got.items()} == want
    assert all(r.n_chars == len(r.text) and r.url == rows[i][1] for i, r in got.items())
    assert extract_main_text(pages.limit(0)).count() == 0


def test_copies_of_one_article_are_not_taken_for_the_template(spark):
    html, text = page(random.Random(1), LAYOUTS["article.org"])
    rows = [(i, f"http://a.org/{i}", html, "x", "x") for i in range(20)]
    got = {r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {f"{text} Subscribe now!"}


def test_all_parts_of_an_article_are_kept(spark):
    """Also those outside the element that holds most of the text."""
    rows = [(i, f"http://a.org/{i}", f"<body><nav>menu {i}</nav><article><div class=intro>Intro {i}</div>"
             f"<p><a href=/>Linked {i}</a><div class=body>{f'long {i} ' * 50}</div></article>", "x", "x")
            for i in range(12)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Intro {i} Linked {i} {f'long {i} ' * 50}".strip() for i in range(12)}


def test_only_closed_elements_are_skipped():
    cases = {
        "<article><p>a<svg class='i'/><p>rest</article>": "a rest",
        "<p>a<button>b<p>c<svg><style/><svg>x</svg>y</svg>d": "a b c d",
        "<p>a<select><option>x</select>b<select><p>c<select>y</select>d": "a b c d",
        "<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> holds": "so x = 1 holds",
        "<p>a<script src=b />b<script>x<p>y</script>c<style>p{}": "a b c",
    }
    assert {html: fill(html, None) for html in cases} == cases


def texts(spark, pages, host="a.org"):
    rows = [(i, f"http://{host}/{i}", html, "x", "x") for i, html in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES).repartition(3)).orderBy("page_id").collect()]


def test_labels_that_articles_share_are_kept(spark):
    """Whatever the number of pages, and whether parts have elements of their own."""
    plain = ("<body><nav>Home</nav><article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>flour {i}</ul><h2>Method</h2>"
             "<p>bake {i}</p><div class='share-prices'>{i} a share</div><p>Join our club</p></article>")
    parts = ("<body><div class=recipe><h1>Dish {i}</h1><section><h2>Ingredients</h2><ul><li>flour {i}</ul></section>"
             "<section><h2>Method</h2><p>bake {i}</p></section><div>{i} a share</div></div><p>Join our club</p>")
    for layout in (plain, parts):
        for n in (9, 10, 30):
            assert texts(spark, [layout.format(i=i) for i in range(n)]) == [
                f"Dish {i} Ingredients flour {i} Method bake {i} {i} a share" for i in range(n)]


def test_each_layout_of_a_host_has_a_template(spark):
    layouts = ["<body><div class=post><h1>Post {i}</h1><p>text {i} and more</p></div><p>Join our club today</p>",
               "<body><section><p>News {i}</p></section><table><tr><td>score {i} to {i}</table><p>Ask us</p>"]
    assert texts(spark, [layouts[i % 2].format(i=i) for i in range(20)]) == [
        f"News {i} score {i} to {i}" if i % 2 else f"Post {i} text {i} and more" for i in range(20)]


def test_near_copies_are_kept_whole(spark):
    """Most of their text repeats, and yet belongs to the article."""
    shared = " ".join(f"<p>A long paragraph {n} that all of them share." for n in range(5))
    pages = [f"<body><article><h1>Copy {i}</h1>{shared}</article>" for i in range(6)]
    assert [t.count("paragraph") for t in texts(spark, pages)] == [5] * 6
