from footfall.llm.url_filter import judge_pages, page_links

RULES = [("block", "net/"), ("allow", "good.net/en/"), ("block", "bad.com/x/")]
# Made-up addresses: each page, where it forwards to or its canonical link, and the expected outcome.
PAGES = [
    ("http://A.Net/q?z", "", "a.net", "/q", "net/", "block"),
    ("https://www.good.net/en/1#top", "", "www.good.net", "/en/1", "good.net/en/", "allow"),
    ("http://notgood.net/en/1", "", "notgood.net", "/en/1", "net/", "block"),
    ("http://a.net", "", "a.net", "", None, "allow"),  # no path, so no rule's path fits
    ("http://alias.org/1", '<link rel="canonical" href="http://bad.com/x/1">', "alias.org", "/1", None, "block"),
    ("http://alias.org/2", '<meta http-equiv="refresh" content="0;url=http://alias.org/1">', "alias.org", "/2", None, "block"),
    ("http://alias.org/3", "<link href='http://bad.com/x/3' rel='canonical'>", "alias.org", "/3", None, "allow"),
    ("http://good.net/en/3", '<link rel=canonical href="//alias.org/3">', "good.net", "/en/3", "good.net/en/", "allow"),
    ("http://free.org/4", '<link rel="stylesheet" href="http://bad.com/x/1">', "free.org", "/4", None, "allow"),
    ("no address", "", "", "", None, "allow"),
    (None, None, "", "", None, "allow"),
    ("a\nb://Host.org/p\nq?r", "", "host.org", "/p\nq", None, "allow"),
]


def test_rules_aliases_and_odd_addresses(spark):
    pages = spark.createDataFrame([(i, p[0], p[1], "x") for i, p in enumerate(PAGES)], "page_id int, url string, html string, host string")
    found = judge_pages(pages, page_links(pages), RULES)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert rows == {i: p[2:] for i, p in enumerate(PAGES)}
    assert judge_pages(pages.limit(0), page_links(pages.limit(0)), RULES).count() == 0


def test_repeated_pages_stay_and_no_rules_allow_all(spark):
    pages = spark.createDataFrame([("http://a.net/1", "")] * 3, "url string, html string")
    assert [r.verdict for r in judge_pages(pages, page_links(pages), []).collect()] == ["allow"] * 3


def test_relative_links(spark):
    links = {"b.html": "/x/b.html", "../c?d=http://e/..": "/c?d=http://e/..", "?id=1": "/x/a?id=1", "./": "/x/", "../../..": "/", "/p/./q": "/p/q"}
    pages = [("https://h.example/x/a?z=1", f'<link rel="canonical" href="{link}">') for link in links]
    found = page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.target for r in found) == sorted(f"http://h.example{t}" for t in links.values())
