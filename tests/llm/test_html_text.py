import html
import re

from geosift.llm.html_text import extract_text, main_text, page_texts

# The pages and texts below are made up for these tests.


def test_blocks_references_and_unclosed_tags():
    page = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style></head><body class="notice-board">
      <nav><ul><li>Home<li>News</ul></nav><article><h1>A &amp;amp; B</h1><p><b>one<br>two  <i>th</i>ree
      <p>four<script>var t="</p>";</script> five</p><!-- <p>no</p> --><ul><li>x<li><p>y</ul>6 &lt; 7 <table><tr><td>a<td>b</table>
      <aside>related</aside><div class="reader-comments"><p>first!</p></div></article><footer>&copy; us</footer>tail"""
    assert main_text(page, set()) == "A &amp; B\none two three\nfour five\nx\ny\n6 < 7\na\nb\ntail"
    assert main_text("", set()) == "" and main_text("<<p", set()) == "<" and main_text("</p></b>a", set()) == "a"
    assert main_text("<div>" * 5000 + "deep", set()) == "deep"


def test_names_do_not_put_the_article_aside():
    article = "<main><article><p>Long story of the day.</p><div class='share'>Tweet</div></article></main>"
    related = "<div class='related'><article>Other</article></div>"
    for page in (f"<div class='content-sidebar-wrap'>{article}{related}</div>", f"<form>{article}<nav>x</nav></form>",
                 article.replace("<main>", "<main class='has-sidebar'>"), "<div class='social'><h1>Long story of the day.</h1></div>"):
        assert main_text(page, set()) == "Long story of the day."


def test_boxes_that_recur_inside_articles_go_and_copied_pages_stay(spark):
    page = lambda i: f"<article><p>Story {i} is a longer one.</p><div class='x1'><p>Buy now!</p></div></article>"
    copy = "<article><div><p>Same story.</p></div><div><p>Same end.</p></div></article>"
    rows = [(i, "http://a.example/", page(i)) for i in range(6)] + [(i, "http://b.example/", copy) for i in range(6, 12)]
    out = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {i: f"Story {i} is a longer one." if i < 6 else "Same story.\nSame end." for i in range(12)}


def test_recurring_subtrees_go_per_host(spark):
    box = '<div class="x1"><p>Weather: sunny</p></div>'
    page = lambda i: f"<body>{box}<article><p>Story {i}</p><p>The end.</p></article></body>"
    rows = [(i, f"http://Big.example/{i}", page(i), "clash") for i in range(6)]
    rows += [(10, "http://small.example/", page(10), ""), (11, None, None, None), (12, "x", "", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    out = {r.page_id: r.text for r in extract_text(df).collect()}
    assert out == {i: f"Story {i}\nThe end." for i in range(6)} | {10: "Weather: sunny\nStory 10\nThe end.", 11: "", 12: ""}
    assert extract_text(df.limit(0)).count() == 0


def test_articles_come_out_whole(spark, tables_dir_small):
    pages = {r.page_id: r for r in spark.read.parquet(f"{tables_dir_small}/pages.parquet").collect()}
    out = page_texts(spark, tables_dir_small).collect()
    assert len(out) == len(pages)
    for r in out:
        article = re.search(r"<article>(.*?)</article>", pages[r.page_id].html, re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]+>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert (r.url, r.text) == (pages[r.page_id].url, "\n".join(filter(None, blocks)))
        assert r.n_chars == len(r.text)
