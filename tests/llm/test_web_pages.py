"""Made-up pages: articles inside different templates, and crawl records of them."""

import gzip
import random
import time

from noctua.llm.page_template import article_texts, extract_articles, page_groups
from noctua.llm.warc_derivatives import derive_records, http_parts, serialized

PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body class="no-sidebar"><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>{body}
<aside>More</aside><form><p>Sign up</p></form><section id="comments"><article class="comment"><p>First!</p></article></section>
<script>var t="</p>";</script><!-- ad --><footer>&copy; me"""


def test_article_without_its_surroundings():
    inside = "<h1>A &amp; B</h1><p>One <b>bold</b>\n  word<br>next<p>Two</p>"
    for body in (f"<article>{inside}</article>", f'<div class="post"><div>{inside}</div></div>'):
        assert article_texts([PAGE.format(body=body)]) == ["A & B\n\nOne bold word next\n\nTwo"]


def test_articles_keep_what_they_share():
    """However many pages there are, a heading of all articles stays and text around them goes."""
    recipe = "<h2>Ingredients</h2><p>Egg {0}</p><h2>Method</h2><p>Boil {0}</p><p>Enjoy your meal</p>"
    for n in (1, 7, 12, 40):
        pages = [PAGE.format(body=f"<article><header class=entry-header><h1>Dish {i}</h1></header>{recipe.format(i)}</article>") for i in range(n)]
        assert article_texts(pages) == [f"Dish {i}\n\nIngredients\n\nEgg {i}\n\nMethod\n\nBoil {i}\n\nEnjoy your meal" for i in range(n)]
    copies = [PAGE.format(body="<article><p>Same</p></article>")] * 20
    assert article_texts(copies) == ["Same"] * 20


def test_menus_that_only_the_template_tells_apart():
    story = "<p>First of {0} and {0}</p><p>Method</p><p>More of {0}, told at some length</p>"
    pages = [f"<div><p>Start</p><p>Shop</p></div><div>{story.format(i)}</div><div><p>Imprint</p></div>" for i in range(12)]
    assert article_texts(pages) == [f"First of {i} and {i}\n\nMethod\n\nMore of {i}, told at some length" for i in range(12)]


def test_broken_markup_takes_little_time():
    article = "<article><svg/><p title='5\" wide>One</p><svg viewBox=0><path/></svg><p>Two</p></article>"
    began = time.process_time()
    for noise in ("<a \"" * 50_000, "<b" * 100_000, "<p class='" * 30_000, '"\'' * 100_000, "<svg" * 20_000):
        article_texts([noise, noise + ">"])
    assert time.process_time() - began < 20
    assert article_texts([article]) == ["One\n\nTwo"]


def test_template_of_several_layouts():
    stories = [" ".join(f"word{i}x{k}" for k in range(20)) + ("<p>News" if i % 5 == 0 else "") for i in range(40)]
    shop = [f"<div><p>News</p><p>Visit our shop</p></div><div><p>{s}</p></div>" for s in stories[:20]]
    club = [f"<div class=b><p>Join the club</p></div><div><p>{s}</p></div>" for s in stories[20:]]
    articles = [s.replace("<p>", "\n\n") for s in stories]
    assert article_texts(shop) == articles[:20]
    assert article_texts([*shop, "", None, "<p>Gone</p>"]) == [*articles[:20], "", "", "Gone"]
    assert article_texts(shop + club) == articles


def test_articles_that_resemble_each_other_stay_whole():
    parts = [" ".join(f"part{k}x{n}" for n in range(20)) for k in range(5)]
    near = ["".join(f"<p>{p}</p>" for p in parts) + f"<p>Version {i}</p>" for i in range(12)]
    other = [f"<p>{' '.join(f'word{i}x{k}' for k in range(50))}</p>" for i in range(30)]
    texts = article_texts([f"<div><p>Our site</p></div><article>{a}</article>" for a in near + other])
    assert texts[:12] == ["\n\n".join([*parts, f"Version {i}"]) for i in range(12)]


def test_odd_rows_are_kept(spark):
    page = PAGE.format(body="<article>x</article>")
    rows = [(1, "http://a.example/1", page, "n"), (2, None, None, None), (3, "no url", "", "n"), (1, "http://a.example/1", page, "n")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars string")
    got = sorted(tuple(r) for r in extract_articles(df).collect() if r.url) + [tuple(extract_articles(df).where("url IS NULL").first())]
    assert got == [(1, "http://a.example/1", "x", 1)] * 2 + [(3, "no url", "", 0), (2, None, "", 0)]
    assert extract_articles(df.limit(0)).count() == 0


def test_copies_of_a_page_are_read_once(spark):
    rows = spark.range(0, 5000, 1, 4).selectExpr("id AS page_id", "'http://a.example/' AS url", """CASE WHEN id % 5 = 0 THEN NULL
        WHEN id < 50 THEN concat('<article>', id) ELSE '<article>Not found' END AS html""")
    groups = page_groups(rows.selectExpr("struct(page_id) AS row", "html AS page", "'a.example' AS host", "unhex(md5(html)) AS page_key"))
    assert groups.count() == 40 + 4 and groups.select("part").distinct().count() == 1
    texts = {r.text: r["count"] for r in extract_articles(rows).groupBy("text").count().collect()}
    assert texts == {"": 1000, "Not found": 3960} | {str(i): 1 for i in range(50) if i % 5}


def test_derived_records_refer_to_their_response(spark):
    html = "<title>T &amp; t</title><p>One</p><p>Two &lt;3</p><script>no</script>"
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Block-Digest": "sha1:X"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nContent-Encoding: gzip\r\n\r\n"
    rows = [(source, head + gzip.compress(html.encode())), (source, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\nx"), (None, None)]
    df = derive_records(spark.createDataFrame(rows, "headers map<string,string>, block binary"))
    got = df.collect()
    assert [r.type for r in got] == ["metadata", "conversion", "metadata", "metadata", "conversion"]
    assert bytes(got[1].content).decode() == "T & t\nOne\nTwo <3"
    assert all(r.headers["WARC-Refers-To"] == "<urn:uuid:1>" for r in got[:3]) and "WARC-Refers-To" not in got[3].headers
    assert b"source-block-digest: sha1:X" in bytes(got[0].content)
    assert bytes(serialized(df).first().record).startswith(b"WARC/1.1\r\n")


def test_responses_in_chunks_and_with_repeated_headers(spark):
    """Random made-up responses, chunked in random places, against their unchunked bodies."""
    rng = random.Random(2)
    for _ in range(300):
        body = bytes(rng.choices(b"0aF\r\n;<p>", k=rng.randrange(60)))
        sent = gzip.compress(body) if rng.random() < 0.3 else body
        cuts = [0, *sorted(rng.sample(range(len(sent) + 1), min(3, len(sent)))), len(sent)]
        chunks = b"".join(b"%x%s\r\n%s\r\n" % (b - a, rng.choice([b"", b";x=1"]), sent[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a)
        head = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nTransfer-Encoding: chunked\r\nSet-Cookie: b=2\r\n"
        head += b"Content-Encoding: gzip\r\n" if sent is not body else b""
        _, headers, got = http_parts(head + b"\r\n" + chunks + b"0\r\n\r\n")
        assert got == body and [v for k, v in headers if k == "set-cookie"] == ["a=1", "b=2"]
    block = b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nHe\r\n3\r\nllo\r\n0\r\n\r\n"
    metadata, text = derive_records(spark.createDataFrame([({"WARC-Record-ID": "<urn:uuid:1>"}, block)], "headers map<string,string>, block binary")).collect()
    assert bytes(text.content) == b"Hello" and b"http-set-cookie: a=1\r\nhttp-set-cookie: b=2" in bytes(metadata.content)
