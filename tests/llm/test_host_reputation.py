from collections import defaultdict

import pytest

from fieldpulse.llm.host_reputation import judge_urls

SCHEMA = "page_id long, url string, rule string, host int"
RULES = {"org/": "allow", "bad.org/": "block", "com/x": "block", "com/y/": "allow", "com/y/1": "block"}


def _posteriors(counts, parents, means):
    """`counts` and `means` by group, `parents` from group to wider group."""
    excess = pairs = 0.0
    for group, (pages, good) in counts.items():
        p = means[parents[group]]
        excess += (good - pages * p) ** 2 - pages * p * (1 - p)
        pairs += pages * (pages - 1) * p * (1 - p)
    alike = min(max(excess / pairs, 0.001), 0.9) if pairs else 0.5
    weight = 1 / alike - 1
    return {g: (good + weight * means[parents[g]]) / (pages + weight) for g, (pages, good) in counts.items()}


def test_rules_and_reputation(spark):
    # Addresses made up for the test.
    known = {"a.s.com": (9, 1), "b.s.com": (5, 0), "c.t.com": (1, 8), "d.co.uk": (0, 0), "new.s.com": (0, 0), "t.com": (0, 6)}
    urls = []
    for host, (bad, good) in known.items():
        urls += [f"http://{host}/x{i}" for i in range(bad)] + [f"https://{host.upper()}/y/a?x=1" for _ in range(good)]
        urls += [f"http://{host}/z#top"]
    urls += [None, "", "no address", "http://", "http://x.bad.org/q", "http://notbad.org/q", "ftp://z.org", "//a://b.org/1?://", "http://t.com/y/12"]
    found = judge_urls(spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)], SCHEMA), RULES).collect()
    assert len(found) == len(urls)
    by_url = {urls[r.page_id]: r for r in found}
    assert [by_url[u].host for u in (None, "", "no address", "http://")] == [""] * 4
    assert by_url["//a://b.org/1?://"][1:4] == ("b.org", "/1", "org/")
    assert by_url["http://x.bad.org/q"][1:5] == ("x.bad.org", "/q", "bad.org/", "block")
    assert by_url["http://notbad.org/q"][3:5] == ("org/", "allow")
    assert by_url["ftp://z.org"][1:4] == ("z.org", "", None)
    assert by_url["http://t.com/y/12"][3:5] == ("com/y/1", "block")

    hosts, domains, suffixes = (defaultdict(lambda: [0, 0]) for _ in range(3))
    domain_of, suffix_of = {}, {}
    for r in found:
        labels = r.host.split(".")
        wide = 2 if r.host.endswith("co.uk") else 1
        suffix, domain = ".".join(labels[-wide:]), ".".join(labels[-wide - 1 :])
        domain_of[r.host], suffix_of[domain] = domain, suffix
        for level, group in ((hosts, r.host), (domains, domain), (suffixes, suffix)):
            level[group][0] += r.rule is not None
            level[group][1] += r.rule is not None and r.verdict == "allow"
    pages, good = (sum(c[k] for c in hosts.values()) for k in (0, 1))
    means = _posteriors(suffixes, dict.fromkeys(suffixes, ""), {"": (good + 1) / (pages + 2)})
    means = _posteriors(domains, suffix_of, means)
    means = _posteriors(hosts, domain_of, means)
    for r in found:
        assert r.good_share == pytest.approx(means[r.host])
        assert r.good_bound >= r.good_share
        assert r.rule or r.verdict == ("block" if r.good_bound < 0.5 else "allow")
    # A new host of a bad domain is judged by the domain.
    assert by_url["http://a.s.com/z#top"].verdict == "block"
    assert by_url["http://new.s.com/z#top"].good_share < by_url["http://t.com/z#top"].good_share


def test_an_empty_table_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", "", 0), (1, "http://a.com/", "", 0)], SCHEMA)
    assert judge_urls(pages.limit(0), RULES).collect() == []
    assert [r.verdict for r in judge_urls(pages, {}).collect()] == ["allow"] * 2
