"""URL rules and vocabulary on made-up addresses."""

from marea.llm.urls import distinct_terms, judge_urls, split_url


def test_host_and_path():
    assert split_url("HTTP://WWW.Example.COM/En/a?x=/b#c") == ("www.example.com", "/En/a")
    assert split_url("https://a.b?x=1/2") == ("a.b", "")
    assert split_url("a://b://c/d") == ("b:", "//c/d")
    assert split_url("www.example.com/en/") == split_url(None) == split_url("") == ("", "")


def test_terms_need_boundaries():
    terms = ("sex", "cheap", "cheap-pills")
    assert distinct_terms("http://essex.org/sex/sexy", terms) == {"sex"}
    assert distinct_terms("sex", terms) == {"sex"}
    assert distinct_terms("http://cheap-pills.org", terms) == {"cheap", "cheap-pills"}


def test_verdicts(spark):
    urls = {
        "http://a.example.com/en/1": ("example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://m.www.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://casino.com/x": ("com/", "allow"),
        "http://notexample.com/en/1": ("com/", "allow"),
        "http://a.com": (None, "allow"),
        "http://b.net/es/": ("net/es/", "block"),
        "http://b.net/es": (None, "allow"),
        "http://casino.org/x": (None, "block"),
        "http://a.org/free": (None, "allow"),
        "http://a.org/free/free": (None, "allow"),
        "http://a.org/free/poker": (None, "block"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0)).count() == 0
