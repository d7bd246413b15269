"""Article extraction from small pages that are made up here."""

from aquaqc.llm import style_tree

# An invented site frame: nothing but its words tells that the plain boxes are no article.
FRAME = """<html><head><title>t</title><style>p{{}}</style></head><body><nav><a>Home</a></nav>
<div class="box"><p>Call us now</p></div><article><h1>{0} title</h1><p>First &amp; {0}<br>line<p>Second
 <b>{0}</b></p></article><div id="comments"><p>I like {0}</p></div><form>Mail <input> {0}</form>
<script>if (a < b) "</p>"</script><footer>&copy; us {0}</footer></body></html>"""


def extract(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in style_tree.extract_articles(pages).collect()}


def test_frames_go_and_articles_stay(spark):
    rows = [(i, f"http://Site.example/{i}", FRAME.format(f"n{i}")) for i in range(40)]
    found = extract(spark, rows)
    assert found == {i: f"n{i} title\n\nFirst & n{i} line\n\nSecond n{i}" for i in range(40)}


def test_sites_without_telling_names_are_judged_by_their_repeats(spark):
    rows = [(i, "http://plain.example/", f"<body><div class=x><p>Same on all</p></div><div class=y><p>Own {i}</p></div>")
            for i in range(60)]
    assert extract(spark, rows) == {i: f"Own {i}" for i in range(60)}


def test_articles_stay_however_much_of_the_site_repeats(spark):
    # Invented pages: links without telling names, one article in 400 copies and 1,000 others.
    links = "".join(f"<li>Link {n}</li>" for n in range(12)) + "<li>More</li>" * 8
    page = f"<body><ul>{links}</ul><div class=x><p>Same on all</p></div><div class=y><p>Same, too<p>{{0}}</div></body>"
    said = {i: f"Own {max(i, 400)}" for i in range(1400)}
    assert extract(spark, [(i, "http://large.example/", page.format(t)) for i, t in said.items()]) == said


def test_what_a_site_repeats_outweighs_names(spark):
    # An invented site with its articles in a branch named like a frame, and a notice without a name.
    page = """<body class="has-sidebar"><h2>Site</h2><div class="share"><article><p>Please give</p><p>First long text {0}
        </p><p>Second long text {0}</p></article><div class="comments">Yes {0}</div></div></body>"""
    found = extract(spark, [(i, "http://named.example/", page.format(i)) for i in range(60)])
    assert found == {i: f"First long text {i}\n\nSecond long text {i}" for i in range(60)}


def test_small_sites_keep_articles_and_lose_what_their_pages_share(spark):
    # Invented sites of one to five pages; a wrapper's name must not cost a page its only long text.
    text = "A long paragraph that tells something about {0}. " * 5
    wrapped = """<body><nav><a>Home</a></nav><main class="content has-sidebar"><h1>On {0}</h1><p>%s</p></main>
        <div class="sidebar"><p>Read more</p></div></body>""" % text
    menu_only = "<body><nav><a>Home</a><a>News</a></nav><footer>All rights reserved</footer></body>"
    notice = "<body><div class=x><p>Please give to {1}</p></div><div class=y><p>%s</p></div></body>" % text
    rows = [(1, "http://one.example/", wrapped.format("one")), (2, "http://menu.example/", menu_only)]
    rows += [(10 + i, "http://few.example/", notice.format(i, "us")) for i in range(5)]
    told = {i: text.format(i).strip() for i in ["one", *range(5)]}
    assert extract(spark, rows) == {1: "On one\n\n" + told["one"], 2: "", **{10 + i: told[i] for i in range(5)}}


def test_odd_pages(spark):
    found = extract(spark, [(1, None, None), (2, "::not a url", ""), (3, "x", "plain text"), (4, None, "<p>a<p>b</div>"),
                            (5, "http://h/", "<script>never closed"), (5, "http://h/", "<!-- <p>x</p> --><li>y")])
    assert found[1] == found[2] == "" and found[3] == "plain text" and found[4] == "a\n\nb"
    assert extract(spark, []) == {}
