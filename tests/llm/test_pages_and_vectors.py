"""URL verdicts and nearest neighbours against plain versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from vellum.llm import nearest, url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_urls_are_judged_by_the_longest_rule_then_by_host(spark):
    urls = [None, "", "no mark", "HTTP://WWW.Example.COM/en/1?x#y", "https://a.example.com/en/", "https://example.com/enx",
            "ftp://x.net/es/a://b/c", "http://notexample.com?/en/", "http://host", "http://É.org/#", "a\n://b.org/\nc?d"]
    bad = [(f"http://bad.site.org/{i}", 1) for i in range(30)] + [("http://bad.site.org/unknown", None)]
    good = [(f"http://good{i % 9}.fine.org/{i}", int(i % 20 == 0)) for i in range(200)]
    pages = spark.createDataFrame([(i, url, outcome, "x") for i, (url, outcome) in enumerate(
        [(url, None) for url in urls] + bad + good)], "page_id long, url string, outcome int, host string")
    got = {row.page_id: row for row in url_filter.judge_urls(pages, RULES).collect()}
    assert len(got) == pages.count()
    for i, (url, _) in enumerate([(url, None) for url in urls] + bad + good):
        host, path = brute.url_parts(url)
        fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
                and path.startswith(r[r.index("/"):])]
        rule = max(fits, key=len, default=None)
        expected = RULES[rule] if rule else "block" if host == "bad.site.org" else "allow"
        assert tuple(got[i])[-4:] == (host, path, rule, expected) or (
            got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, expected), url
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_hosts_without_outcomes_take_their_domains_reputation(spark):
    urls = [(f"http://h{i % 6}.bad{i % 5}.org/{i}", 1) for i in range(300)]
    urls += [(f"http://h{i % 6}.fine{i % 20}.org/{i}", 0) for i in range(1200)]
    unknown = {"http://new.bad1.org/": "block", "http://new.fine1.org/": "allow",
               "http://new.other.org/": "allow", "http://new.other.net/": "allow", None: "allow"}
    pages = spark.createDataFrame(urls + [(url, None) for url in unknown], "url string, outcome int")
    got = {row.url: row.verdict for row in url_filter.judge_urls(pages, {}).collect()}
    assert {url: got[url] for url in unknown} == unknown
    assert all(got[url] == ("block" if ".bad" in url else "allow") for url, _ in urls)


def exact(vectors, query, k):
    own = vectors[query]
    scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors.items() if i != query)
    return [(i, -score) for score, i in scores[:k]]


def test_nearest_vectors_reach_nine_tenths_of_brute_force(spark):
    random = np.random.default_rng(2)
    centers = random.normal(size=(12, 24))
    rows = {i: (centers[i % 12] + random.normal(size=24) * random.uniform(0.3, 1.5)).tolist() for i in range(3000)}
    rows |= {i: rows[0] for i in range(3000, 3700)}  # one very common vector
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [math.nan] * 24), (9003, [None] * 24), (9004, [1.0]), (None, rows[1])]
    table = spark.createDataFrame(list(rows.items()) + odd, "vec_id long, embedding array<double>").repartition(4)
    found = {}
    for row in nearest.search(table, table.where("vec_id % 20 = 0")).collect():
        found.setdefault(row.query_id, []).append(row)
    assert set(found) == {i for i in rows if i % 20 == 0}
    hits = total = 0
    for query, got in found.items():
        got.sort(key=lambda row: row.rank)
        assert [row.rank for row in got] == list(range(1, 21))
        assert [(-row.score, row.vec_id) for row in got] == sorted((-row.score, row.vec_id) for row in got)
        expected = exact(rows, query, 20)
        hits += len({row.vec_id for row in got} & {i for i, _ in expected})
        total += 20
        assert got[0].score == pytest.approx(sum(a * b for a, b in zip(rows[query], rows[got[0].vec_id])))
    assert hits / total >= 0.9


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 5)], "vec_id long, embedding array<float>")
    got = nearest.search(table, table).collect()
    assert len(got) == 12 and max(row.rank for row in got) == 3
    assert nearest.search(table.limit(0), table).count() == 0
    assert nearest.search(table, table.limit(0)).count() == 0


def test_registered_domains(spark):
    hosts = {"www.shop.co.uk": ("co.uk", "shop.co.uk"), "shop.co.uk:80": ("co.uk", "shop.co.uk"), "co.uk": ("co.uk", "co.uk"),
             "a.b.example.com": ("com", "example.com"), "me@x.disco.uk": ("uk", "disco.uk"), "localhost": ("localhost",) * 2,
             "10.0.0.7": ("ip", "10.0.0.7"), "ann.blogs.example": ("blogs.example", "ann.blogs.example"), "": ("", "")}
    df = spark.createDataFrame([(host,) for host in hosts], "host string")
    got = df.select("host", *url_filter.site_names(F.col("host"), ("blogs.example",))).collect()
    assert {row[0]: (row[1], row[2]) for row in got} == hosts


def test_sites_under_one_registry_do_not_share_a_reputation(spark):
    # Made-up sites: one is bad on all its hosts, the others are fine.
    rows = [(f"https://h{i % 4}.bad.co.uk/{i}", 1) for i in range(200)]
    rows += [(f"https://www.fine{i % 40}.co.uk/{i}", 0) for i in range(400)]
    rows += [("https://new.bad.co.uk/", None), ("https://new.fine1.co.uk/", None), ("https://unseen.co.uk/", None)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "url string, outcome int"), {}).collect()
    assert {row.host for row in judged if row.verdict == "block"} == {"new.bad.co.uk", *(f"h{i}.bad.co.uk" for i in range(4))}
