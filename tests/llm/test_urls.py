"""URL verdicts against running every rule on every URL."""

from __future__ import annotations

import random
import re

import pytest

from pitwall.llm.urls import (SITE_RULES, UNWANTED_HOSTS, file_rules, filter_rule, filter_urls, read_rules,
                              site_rule, split_url)


def brute(url, sites):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for verdict, site in sites:
        name, _, prefix = site.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + prefix):
            fits.append((len(site), site, verdict))
    return host, path, max(fits, default=(0, None, None))[1:]


def test_every_rule_finds_its_urls(spark):
    pick = random.Random(4)
    hosts = ["example.org", "a.EXAMPLE.org", "notexample.org", "org", "x.com", "com", "de.fr",
             "ads-track.example.net", "casino.net", "casinos.net", "é.org", "x.org:80"]
    paths = ["", "/", "/es/1", "/es", "/en/1", "/en/12", "/en/2", "/EN/1", "/fr/", "/de/x?y=/fr/", "?a",
             "#/de/", "/x://y/z"]
    urls = [None, "", "no scheme", "://", "http://", "a://b.com/fr/://c", "http://x.org/\n/es/",
            "http://example.org/" + "long/" * 20_000]
    urls += [pick.choice(["http://", "https://"]) + h + p for h in hosts for p in paths]
    rows = [(i // 2, u, "x") for i, u in enumerate(urls)]
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    sites = [(r.verdict, r.site) for r in SITE_RULES]
    expected = []
    for page_id, url, _ in rows:
        host, path, (rule, verdict) = brute(url, sites)
        unwanted = host in ("ads-track.example.net", "casino.net")
        expected.append((page_id, host, path, rule, verdict or ("block" if unwanted else "allow")))
    assert sorted(map(repr, (tuple(r)[:5] for r in got))) == sorted(map(repr, expected))


def test_rules_lie_under_their_rarest_token():
    rules = (site_rule("block", "shop.com/en/sale"), *UNWANTED_HOSTS[2:3])
    assert file_rules(rules, {"com": 90, "en": 5, "shop": 7, "bets": 1, "free": 3}) == {
        "en": [0], "bets": [1]}
    assert split_url("HTTP://Ab.C/D?e") == ("ab.c", "/D")


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_filter_syntax():
    cases = {"||ads.net^": (["ads.net/", "a.ads.net/x", "ADS.net"], ["bads.net/", "ads.network/", "x.com/ads.net/"]),
             "/banner/*/img": (["x.com/banner/a/b/img9", "x.com/BANNER//img"], ["x.com/banner/img", "banner/a/"]),
             "-ad.js|": (["x.com/top-ad.js"], ["x.com/top-ad.json", "x.com/top-ad.js/"]),
             "track^id": (["x.com/mytrack/id5"], ["x.com/track-id", "x.com/trackid"])}
    for line, (fit, other) in cases.items():
        rule = filter_rule(line)
        assert all(re.match(rule.pattern, u) for u in fit), line
        assert not any(re.match(rule.pattern, u) for u in other), line
    assert filter_rule("@@||ads.net/ok/").verdict == "allow"
    assert filter_rule("! a comment") is filter_rule("[a heading]") is filter_rule(" ") is None
    for line in ("||a.com^$script", "|http://a.com", "a.com##.ad", "||"):
        with pytest.raises(ValueError):
            filter_rule(line)


def test_a_hundred_thousand_rules_equal_running_them_all(spark):
    pick = random.Random(12)
    names = [f"{a}{b}" for a in "abcdefgh" for b in range(60)]
    forms = ("||{0}.{1}.com^", "||{0}.com/{1}/{2}", "/{0}/{1}-{2}.", "{0}{1}/{2}^", "@@||{0}.com^*/{1}{2}|",
             "||{0}-{1}.net/*{2}/", "/{0}*{1}/{2}/")
    lines = {pick.choice(forms).format(*pick.choices(names, k=3)) for _ in range(101_000)}
    assert len(lines) > 100_000
    rules = read_rules(spark.createDataFrame([(line,) for line in [*lines, None, "! made up"]], "line string"))
    assert len(rules) == len(lines)
    urls = []
    for line in pick.sample(sorted(lines), 30):
        near = re.sub("[@|]", "", line).replace("^", "/").replace("*", pick.choice(["", "x", "/y/"]))
        urls.append("http://" + ("h.org" if near[0] == "/" else "") + near.upper() + pick.choice(["", "z", "/z"]))
    got = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    found = {k: (False, "") for k in range(len(urls))}
    texts = ["".join(split_url(url)) for url in urls]
    for rule in rules:
        fits = re.compile(rule.pattern).match
        for k, text in enumerate(texts):
            if fits(text):
                found[k] = max(found[k], (rule.verdict == "allow", rule.pattern))
    assert {r.page_id: r.pattern for r in got} == {k: pattern or None for k, (_, pattern) in found.items()}
    assert sum(bool(p) for _, p in found.values()) > 10
