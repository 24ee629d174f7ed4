"""Main text of web pages (all pages are made up)."""

import html
import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from bracketry.llm.html_text import main_texts

SCHEMA = "page_id bigint, url string, html string"


def texts(spark, pages, **limits):
    rows = [(k, u, h) for k, (u, h) in enumerate(pages)]
    return {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, SCHEMA).withColumn("text", F.lit(1)), **limits).collect()}


def test_articles_of_stored_pages(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "pages.parquet"))
    found = {r.page_id: r for r in main_texts(pages).collect()}
    assert len(found) == pages.count()
    for r in pages.collect():
        article = re.search(r"<article>(.*)</article>", r.html or "", re.S)
        blocks = re.split(r"</?(?:h1|p)>", article[1]) if article else []
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]+>", "", b)).split()) for b in blocks]
        assert found[r.page_id].text == "\n".join(filter(None, blocks)), r.page_id
        assert found[r.page_id].n_chars == len(found[r.page_id].text)


def test_template_subtrees_go_where_no_article_is_marked(spark):
    frame = "<div><p>Example News</p><div>All topics <a href='/'>home</a></div></div><div><p>{}</p><p>{}</p></div><div>Printed in\nSampletown</div>"
    site = [(f"http://a.example.com/{k}", frame.format(f"story {k}", "shared words" if k == 1 else f"more {k}")) for k in range(10)]
    found = texts(spark, site + [("http://b.example.com/", frame.format("x", "y"))])
    assert found[3] == "story 3\nmore 3" and found[1] == "story 1\nshared words"
    assert found[10] == "Example News\nAll topics home\nx\ny\nPrinted in Sampletown"


def test_repeated_articles_stay(spark):
    page = "<nav>menu</nav><main><h1>A &amp; B</h1><p>Same text</p><section class='comments'><p>first!</p></section></main>"
    assert set(texts(spark, [("http://a.example.com/", page)] * 20).values()) == {"A & B\nSame text"}


def test_repeated_whole_pages_stay(spark):
    for story in ("<article><h1>A</h1><p>Same text</p></article>", "<div><h1>A</h1><p>Same text</p></div>"):
        page = f"<html><body><div>{story}</div></body></html>"
        assert set(texts(spark, [("http://a.example.com/", page)] * 20).values()) == {"A\nSame text"}


def test_class_words_around_the_article_do_not_count(spark):
    article = "<article><p>Story</p><div class='share'>share this</div></article>"
    around = [
        "<body class='has-sidebar'>{}</body>",
        "<html class='no-banner'><body class='no-sidebar'><p>top</p>{}</body></html>",
        "<div id='content-sidebar-wrap'>{}<div class='sidebar'>more</div></div>",
        "<main><div class='no-sidebar'>{}</div></main>",
        "<div class='widget-area'><main>{}</main></div><div class='related'><article>teaser</article></div>",
        "{}<div class='comments'><article>first!</article></div>",
    ]
    found = texts(spark, [(f"http://{k}.example.com/", a.format(article)) for k, a in enumerate(around)] + [("http://x.example.com/", "<body class='has-menu'>plain</body>")])
    assert [found[k] for k in sorted(found)] == ["Story"] * len(around) + ["plain"]


def test_boxes_repeated_inside_articles_go(spark):
    box = "<div class='x1'><p>Tell your friends</p><p>Licence: free</p></div>"
    page = "<body><main><article><h1>{0}</h1><p>Story {0}</p>" + box + "</article></main></body>"
    site = [page.format(k) for k in range(10)] + [page.format("again")] * 10
    index = "<main>" + "".join(f"<article><p>Story {k}</p><p>Read on</p></article>" for k in range(6)) + "</main>"
    found = texts(spark, [("http://a.example.com/", h) for h in site] + [("http://b.example.com/", index)])
    assert found[3] == "3\nStory 3" and found[15] == "again\nStory again"
    assert found[20] == "\n".join(f"Story {k}\nRead on" for k in range(6))


def test_what_articles_share_or_are_built_with_stays(spark):
    story = "<h1>{0}</h1><p>Story {0} with some more words</p>"
    forms = "<body><form action='x'><div><input>" + story + "</div></form></body>"
    builder = "<article>" + "".join(f"<div class='elementor-widget widget-text'><p>{f'Part {k} ' * 20}</p></div>" for k in range(4)) + "</article>"
    paper = "<article><p>We measure</p><section id='related-work'><p>" + "Others measured. " * 20 + "</p></section><p>Results</p></article>"
    icons = "<article><svg-icon name='a'></svg-icon><button-group><p>One</p></button-group><button class='x'><p>Two</p><select><p>Three</p></article>"
    recipe = "<article><h1>Cake {0}</h1><h2>Ingredients</h2><ul><li>Salt</li><li>{0} eggs</li></ul><h2>Method</h2><p>Bake {0} hours</p></article>"
    comments = "<article><p>Story</p><div class='comments'><p>a much longer comment than the story itself</p></div><form><p>Write to us</p></form></article>"
    pages = [forms.format("a"), builder, paper, icons, comments] + [recipe.format(k) for k in range(20)]
    found = texts(spark, [("http://a.example.com/", p) for p in pages])
    assert [found[k] for k in range(5)] == ["a\nStory a with some more words", "\n".join(" ".join([f"Part {k}"] * 20) for k in range(4)), "We measure\n" + " ".join(["Others measured."] * 20) + "\nResults", "One\nTwo\nThree", "Story"]
    assert found[12] == "Cake 7\nIngredients\nSalt\n7 eggs\nMethod\nBake 7 hours"


def test_templates_match_a_count_of_all_boxes(spark):
    """Boxes drawn at random: those on eight different pages of a host go, however large the host."""
    draw = random.Random(3)
    pages = [(f"http://{k % 2}.example.com/", sorted(draw.sample(range(60), 6)) if k % 3 else [k % 40]) for k in range(120)]
    built = [(u, f"<article><p>Story {k}</p>" + "".join(f"<div><p>Box {b}</p></div>" for b in boxes) + "</article>") for k, (u, boxes) in enumerate(pages)]
    count = Counter((u, b) for u, boxes in pages for b in boxes)
    found = texts(spark, built)
    for k, (u, boxes) in enumerate(pages):
        assert found[k] == "\n".join([f"Story {k}", *(f"Box {b}" for b in boxes if count[u, b] < 8)])


def test_odd_markup(spark):
    odd = [None, "", "plain &lt;text&gt;  only", "<p>a<p>b<br>c<li>d", "<article><p>x</article>y", "<!-- <p>no</p>", "<script>if (a<b) '</p>'</script>z", "1 < 2 <b>and</b> 3", "<p a='>'>q</p>", "<article>un<i>clo</i>sed", "<" * 20_000, "<p>" * 3000 + "deep", "<a '" * 5000]
    found = texts(spark, [(None if k % 2 else "http://[bad", h) for k, h in enumerate(odd)])
    assert [found[k] for k in range(10)] == ["", "", "plain <text> only", "a\nb c\nd", "x", "", "z", "1 < 2 and 3", "q", "unclosed"]
    assert found[11] == "deep" and len(found) == len(odd)
    assert texts(spark, []) == {}
