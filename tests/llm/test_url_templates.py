from caremap.llm.url_templates import judge_urls


def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return [tuple(r)[1:5] for r in judge_urls(pages).orderBy("id").collect()]


def test_hosts_paths_and_rules(spark):
    urls = ["http://A.Example.NET/en/1?x=/", "https://a.example.net/fr/1#top", "http://example.net", "http://x.org/fr/",
            "http://x.org/fr", "http://notnet/", "http://net/a", "http://a.example.com/de/9", "no scheme/en/", None, "",
            "http://h?a/b", "x://y://z/w", "http://a\nb/c\nd"]
    found = judged(spark, urls)
    assert [r[:3] for r in found] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("a.example.net", "/fr/1", "net/"), ("example.net", "", None),
        ("x.org", "/fr/", "org/fr/"), ("x.org", "/fr", None), ("notnet", "/", None), ("net", "/a", "net/"),
        ("a.example.com", "/de/9", "example.com/de/"), ("", "", None), ("", "", None), ("", "", None),
        ("h", "", None), ("y:", "//z/w", None), ("a\nb", "/c\nd", None)]
    assert [found[i][3] for i in (0, 1, 3, 6, 7)] == ["allow", "block", "allow", "block", "block"]


def test_unruled_urls_follow_their_branch(spark):
    """The host has no rule for /x/; its labelled neighbours decide. Rules of the test's own."""
    from caremap.llm.url_templates import Rule
    rules = (Rule("s.com", "/x/ad", "block"), Rule("s.com", "/y/ok", "allow"))
    urls = ([f"http://s.com/x/ad{i}" for i in range(40)] + [f"http://s.com/y/ok{i}" for i in range(40)]
            + ["http://s.com/x/7", "http://s.com/y/7", "http://other.org/x/7"])
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.id: (r.verdict, r.template) for r in judge_urls(pages, rules).collect()}
    assert found[80] == ("block", "/x/*") and found[81] == ("allow", "/y/*") and len(found) == 83


def test_parts_of_a_host_without_examples_are_allowed(spark):
    urls = [f"http://www.example.com/{part}/{i}" for part in ("de", "en", "fr") for i in range(40)]
    found = judged(spark, [*urls, "http://www.example.com/about"])
    assert [r[3] for r in found] == ["block"] * 40 + ["allow"] * 81


def test_an_empty_table(spark):
    assert judged(spark, []) == []
