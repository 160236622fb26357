"""URL rules against plain string comparison."""

from __future__ import annotations

from salesmart.llm.url_filter import TRACKER_RULES, judge_urls, site_rule

SITES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("allow", "example.org", "/es/ok")]


def _expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = rest[:end].lower()
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in SITES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "block" if host.startswith("ads.") else "allow"))
    return host, path, rule, verdict


def test_hosts_paths_and_longest_rule(spark):
    urls = [None, "", "no address", "http://A.ORG/x", "http://org", "http://org/", "https://example.org/es/1?q=/es/ok", "https://m.example.org/es/okay#x"]
    urls += ["http://x.com/example.org/es/", "http://notexample.org/es/", "http://ads.x.com/1", "http://b.com?u=http://c.org/", "x://" + "a" * 5000 + ".org/é/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, [*(site_rule(*x) for x in SITES), *TRACKER_RULES]).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [_expected(x) for x in urls]
    assert judge_urls(pages.limit(0), TRACKER_RULES).count() == 0
