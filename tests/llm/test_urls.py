"""URL filters on hand-written pages."""

from counterwatch.llm.urls import judge_urls


def judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(found) == len(urls)
    return [found[i] for i in range(len(urls))]


def test_hosts_paths_and_rules(spark):
    cases = {
        "http://WWW.Example.com/en/1?a=/x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://m.example.com/de/1": ("m.example.com", "/de/1", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "x://a.org#f": ("a.org", "", None, "allow"),
        "http://a.org/http://b.com/": ("a.org", "/http://b.com/", None, "allow"),
        "no scheme/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://É.org/É\nb": ("É.org", "/É\nb", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = judged(spark, list(cases))
    assert {u: (r.host, r.path, r.rule, r.verdict) for u, r in zip(cases, found)} == cases


def test_templates_follow_their_labels(spark):
    urls = [f"http://site.net/{part}/{i}" for part in ("es", "fr", "en") for i in range(40)]
    urls += [f"http://casino-1.org/{i}/{'x/' * (i % 7)}" for i in range(40)] + ["http://site.org/" + "a/" * 5000]
    found = judged(spark, urls)
    assert {r.verdict for r in found[80:120]} == {"allow"}  # no label of their own
    assert {r.verdict for r in found[120:160] if r.template != "casino-1.org"} >= {"block"}
    assert found[160].verdict == "allow"
    assert found[80].template == "site.net/en/*" and found[80].template == found[100].template


def test_an_empty_table_gives_an_empty_result(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
