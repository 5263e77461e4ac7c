import html
import random
import re
from collections import Counter

from trustgraph.llm import html_text


def text(source, templates=()):
    return html_text.Page(source).text(set(templates))


def test_blocks_references_and_markup():
    source = """<html><head><title>no</title><style>p{}</style></head><body><nav><a>menu</a></nav><article><header><h1>Ti&shy;tle
      </h1></header><p>One <b>bold</b>er&nbsp;&amp; more<br>line<p>Two <i>open<script>var t="</p>";</script><p>
      <aside>side</aside><div class="reader-comments">first!</div><ul><li>x<li>y</ul></article><footer>end</footer>"""
    assert text(source) == "Ti\xadtle\n\nOne bolder & more line\n\nTwo open\n\nx\n\ny"


def test_odd_markup():
    assert text("") == "" and text("plain &lt;text&gt;") == "plain <text>"
    assert text("<p>a<!-- never closed <p>b") == "a"
    assert text("<p title='a>b'>c</p></div></p>d") == "c\n\nd"
    assert text("<div>" * 5000 + "deep") == "deep"


def test_only_whole_names_start_a_skipped_element():
    assert text("<article><p>a <svg viewBox='0 0 1 1'/> b <svg-icon></svg-icon> c<title-bar></title-bar></p><p>d</article>") == "a b c\n\nd"
    assert text("<article><p>a<svg><text>no</text></svg>b</article>") == "ab"
    assert text("<article><p>so <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='TeX'>x=2"
                "</annotation></semantics></math> holds</article>") == "so x=2 holds"


def test_what_encloses_the_main_text_is_no_aside():
    for start in ("<form id='aspnetForm'>", "<body class='has-sidebar'>", "<div class='content with-sidebar'>"):
        assert text(f"{start}<nav>menu</nav><article class='post no-sidebar'><p>own text</p></article>") == "own text"
        assert text(f"{start}<nav>menu</nav><p>own text of the page</p>") == "own text of the page"
    assert text("<body class='has-sidebar'><article><p>own text</article><div class='comments'><article><p>first!</article></div>") == "own text"


def test_templates_of_a_site_are_removed_without_an_article(spark):
    page = ("<body><div class='top'>welcome {0}</div><div class='box{0}'><p>own text of page {0}, which is long enough "
            "to be most of it</p></div><div class='legal'>all rights {0}</div></body>")
    rows = [(i, f"https://Site.example/{i}", page.format(i)) for i in range(12)]
    rows += [(100, "https://other.example/", page.format(100)), (101, None, None), (102, "no url", ""), (103, None, "<p>x")]
    rows += rows[:1]
    pages = spark.createDataFrame([(*r, "k") for r in rows], "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert found[3] == "own text of page 3, which is long enough to be most of it"
    assert found[100].startswith("welcome 100\n\n") and found[100].endswith("all rights 100")
    assert (found[101], found[102], found[103]) == ("", "", "x")
    assert html_text.extract_text(pages).count() == len(rows)
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_classed_paragraphs_are_no_template(spark):
    words = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge".split()
    own = [[f"The {a} stands by the {words[(i + k) % 12]}." for k in (1, 2, 3, 4)] for i, a in enumerate(words)]
    rows = [(i, f"https://site.example/{i}", "<div class='top'>Welcome to the site</div>" + "".join(
        f"<p class='text'>{t} In <span class='city'>Berlin</span> too.</p>" for t in texts)) for i, texts in enumerate(own)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: "\n\n".join(f"{t} In Berlin too." for t in texts) for i, texts in enumerate(own)}


def test_articles_stay_whole_even_if_a_site_repeats_them(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    found = {r.page_id: r.text for r in html_text.page_texts(spark, f"{data_dir}/sf0.01").collect()}
    for r in pages.collect():
        article = re.search("<article>(.*?)</article>", r.html, re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert found[r.page_id] == "\n\n".join(b for b in blocks if b)


def test_what_recurs_in_the_articles_of_a_site_is_removed(spark):
    words = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge".split()
    box = "<div class='x1'><p>Tell your friends</p><a>Send</a></div>"
    own = [[f"The {a} stands by the {words[(i + k) % 12]} and waits for rain." for k in (1, 2, 3)] for i, a in enumerate(words)]
    article = "<article><h2>Summary</h2><p>{}</p>" + box + "<p>{}</p><ul><li>Yes<li>{}</ul><p><a href='/terms'>Read our terms.</a></p><p>Serves 4.</p></article>"
    pages = [article.format(*texts) for texts in own]
    copied = "<article>" + "".join(f"<p>Part {w} of a text that the site repeats.</p>" for w in words) + "<p>{}</p></article>"
    pages += [copied.format("same")] * 8 + [copied.format(w) for w in words]
    rows = [(i, f"https://site.example/{i}", page) for i, page in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    found = {r.page_id: r.text.split("\n\n") for r in found}
    for i, (a, b, c) in enumerate(own):
        assert found[i] == ["Summary", a, b, "Yes", c, "Serves 4."]
    assert all(len(found[i]) == 13 for i in range(12, len(rows)))


def test_names_made_from_headings_remove_nothing():
    assert text("<article><section id='navigation'><p>By the stars.</p></section></article>") == "By the stars."
    assert text("<article><h2 id='social-effects'>Social effects</h2><p>Few.</p></article>") == "Social effects\n\nFew."
    assert text("<article><div class='article-header'><h1>Title</h1></div><p>Text</p></article>") == "Title\n\nText"


def test_parts_of_names_count_only_if_a_site_uses_them_often(spark):
    words = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge".split()
    page = ("<article><h1>On {0}</h1><p>The {0} stands here, and many have seen it.</p><div class='{1}'>Is {0} for all?</div>"
            "<div class='reader-comments'>I like {0}</div><div class='werbung'><p>Jetzt kaufen</p></div></article>")
    rows = [(i, "https://site.example/", page.format(w, "social-effects" if i == 3 else "plain")) for i, w in enumerate(words)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        i: f"On {w}\n\nThe {w} stands here, and many have seen it.\n\nIs {w} for all?" for i, w in enumerate(words)}


def test_template_counts_equal_those_of_a_plain_count(spark):
    rng = random.Random(2)
    boxes = [f"<div class='b'>box {chr(97 + i) * 3}</div>" for i in range(8)]
    rows = [(f"h{rng.randrange(3)}", "".join(b for i, b in enumerate(boxes) if rng.random() < i / 8) + f"<p>page {chr(97 + n % 26)}{n // 26 * 'x'}")
            for n in range(60)]
    pages = spark.createDataFrame([(f"http://{h}/", page) for h, page in rows], "url string, html string")
    found = {r.host: set(r.templates) - {0} for r in html_text.site_templates(pages, 5, 0.5).collect()}
    for host in ("h0", "h1", "h2"):
        own = [set(html_text.Page(p).structures(set()).values()) for h, p in rows if h == host]
        counts = Counter(key for keys in own for key in keys)
        assert found[host] == {key for key, n in counts.items() if n >= 5 and 2 * n >= len(own)}
