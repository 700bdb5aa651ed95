import random

from venuelens.llm.html_text import main_text, parse_page, site_of

PAGES = "page_id long, url string, html string, site string, blocks string, path string"


def make(spark, rows):
    return spark.createDataFrame([(*r, None, None, None) for r in rows], PAGES).repartition(3)


def test_blocks_of_untidy_markup():
    blocks, _ = parse_page(
        "<title>No</title><P>One &amp; two&nbsp;<b>three<br>four<p class=x>Fi<i>ve</i></p></div>"
        "<script>if (a<b) '</p>'</script><ul><li>a<li>b</ul><!-- <p>gone</p> -->tail <a title='>'>link</a> 1 < 2")
    assert [b[2] for b in blocks] == ["One & two three four", "Five", "a", "b", "tail link 1 < 2"]


def test_frame_elements_and_classes_go(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><a>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Head line</h1><p>Body\n text.</p></article>"
            "<div id=comments><p>First!</p></div><form>Name<input></form><footer>(c)</footer></body></html>")
    got = main_text(make(spark, [(1, "https://a.example/x", page)])).first()
    assert (got.page_id, got.text) == (1, "Head line\nBody text.")


def test_class_words_of_whole_pages_and_articles_keep_their_text(spark):
    pages = [
        '<body class="home has-sidebar"><article class="post comments-open"><header class="entry-header">'
        '<h1>Head</h1></header><p>Body of it.</p><div class="share">Tell all</div></article></body>',
        '<div class="with-sidebar"><p>A long story, told in full.</p><div class="sidebar">Links</div></div>',
        '<header><h1>Site</h1></header><article><p>Text</p></article>']
    got = main_text(make(spark, [(i, f"http://s{i}.example/", p) for i, p in enumerate(pages)])).collect()
    assert {r.page_id: r.text for r in got} == {
        0: "Head\nBody of it.", 1: "A long story, told in full.", 2: "Text"}


def test_comments_sidebars_and_adverts_go_however_long_and_sections_stay(spark):
    long = "This goes on and on. " * 20
    pages = [
        f'<main><p>Short article.</p><div id="comments"><p>{long}</p></div></main>',
        f'<div><p>Short article.</p><div class="sidebar left">{long}</div></div>',
        '<p>Short <span class="ad">Buy <span>now</span>!</span>article.</p><section class="related-posts">More</section>',
        '<article><p>One</p><section class="related-work">Two</section><div class="share-price">Three</div>'
        '<div class="notice-period">Four</div><p><span class="ad">never closed</p></article>']
    got = main_text(make(spark, [(i, f"http://s{i}.example/", p) for i, p in enumerate(pages)])).collect()
    assert {r.page_id: r.text for r in got} == {
        0: "Short article.", 1: "Short article.", 2: "Short article.", 3: "One\nTwo\nThree\nFour\nnever closed"}


def test_what_recurs_on_a_site_goes(spark):
    """Boxes without telling names are only known by standing on every page."""
    rng = random.Random(1)

    def page(i):
        words = " ".join(rng.choice("abcdefgh") * 5 for _ in range(20))
        return f"<div><div class=u1>Welcome to our site</div><div class=u2><p>{words} {i}</p></div></div>"

    rows = [(i, f"http://www.site.example:80/{i}", page(i)) for i in range(30)]
    copies = [(100 + i, f"http://copy.example/{i}", "<div><p>The same article</p></div>") for i in range(30)]
    got = {r.page_id: r.text for r in main_text(make(spark, rows + copies)).collect()}
    assert all("Welcome" not in got[i] and str(i) in got[i] for i in range(30))
    assert all(got[100 + i] == "The same article" for i in range(30))   # copies of one page count once


def test_odd_rows(spark):
    rows = [(1, None, None), (2, None, ""), (3, "not a url", "plain text"), (4, "x", "<p>a"), (4, "x", "<p>a"),
            (None, "x", "<p>" + "word " * 50_000), (5, "x", "<a b='"), (6, "x", "<script>never closed")]
    got = main_text(make(spark, rows)).collect()
    assert len(got) == len(rows)
    text = {r.page_id: r.text for r in got}
    assert text[1] == text[2] == text[6] == "" and text[3] == "plain text" and text[4] == "a"
    assert len(text[None]) == 50_000 * 5 - 1
    assert main_text(make(spark, [])).collect() == []


def test_site_names(spark):
    urls = spark.createDataFrame([("HTTPS://user@WWW.Example.org:443/a?b",), (None,), ("a.example/x@y",)], "url string")
    assert [r[0] for r in urls.select(site_of("url")).collect()] == ["example.org", "", "a.example"]
