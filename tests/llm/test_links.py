"""Vector links, url verdicts and components against brute force."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakestar.llm import url_reputation, vector_links
from lakestar.llm.arrays import distinct, even_batches
from lakestar.llm.components import connected_components
from lakestar.llm.meeting import connecting_links


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (139, 100)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


def test_members_of_a_large_group_that_no_leader_links_are_found(spark):
    # only neighbours in a chain of 120 link, and 30 members link with nothing; all share a key
    entries = spark.createDataFrame([(key, node) for node in range(150) for key in (1, 1000 + node // 2)], "key long, node long")
    near = (F.col("b") - F.col("a") == 1) & (F.col("b") < 120)
    found = connected_components(connecting_links(entries, F.lit(True), lambda pairs: pairs.where(near))).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(120)}


def test_small_groups_are_compared_at_once(spark):
    entries = spark.createDataFrame([(key, node) for key in range(3) for node in range(5)], "key int, node long")
    seen = []

    def compare(pairs):
        seen.append(pairs.count())
        return pairs.where("b = a + 3")

    links = connecting_links(entries, F.lit(True), compare, leaders=1).collect()
    assert sorted(tuple(r) for r in links) == [(0, 3), (1, 4)]
    assert seen == [10, 0, 0]


def edited_lines(count: int) -> list[str]:
    """Made-up lines that differ in up to a fifth of their characters, some cut short."""
    draw = random.Random(5)
    base = draw.choices("abcdefgh é", k=120)
    lines = []
    for _ in range(count):
        line = [draw.choice("xyz") if draw.random() < 0.04 else c for c in base]
        lines.append("".join(line)[:draw.choice([1, 4, 5, 90, 120, 120])])
    return lines


def test_distinct_values_come_in_order():
    values = np.array([7, 2**63, 0, 7, 7, 2**64 - 1, 0], np.uint64)
    assert distinct(values).tolist() == [0, 7, 2**63, 2**64 - 1]
    assert distinct(values[:1]).tolist() == [7]
    assert distinct(values[:0]).tolist() == []


def test_batches_are_cut_by_the_size_of_their_texts():
    batch = pa.RecordBatch.from_arrays([pa.array(["x" * n if n else None for n in (0, 5, 9, 1, 100, 2, 2, 2, 2)])], names=["text"])
    parts = [part.num_rows for part in even_batches([batch, batch.slice(0, 0)], [0], rows=3, size=10)]
    assert parts == [2, 2, 1, 3, 1]


def test_vector_links_are_exact(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = [*np.repeat(centres, 5, axis=0) + rng.normal(size=(200, 16)) * 0.15, *[centres[0]] * 3]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    found = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert len(found) == len(rows) + len(odd)
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(1) - 1).tolist()
    for i, j in zip(*np.nonzero(near)):
        assert found[i].component_id == found[j].component_id <= min(i, j)
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_rules_then_reputation(spark):
    pages = [(1, "https://a.example.org/es/1?x"), (2, "http://EXAMPLE.org/en/12"), (3, "http://x.com/de/1"), (4, "http://x.com/fr"), (5, None),
             (6, "no scheme"), (7, "ftp://bad.net/9#top"), (8, "http://notexample.org/es/"), (9, "http://good.net")]
    outcomes = [("http://bad.net/", True)] * 60 + [("http://good.net/", False)] * 60 + [("http://good.net/", None)]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "url string, bad boolean")).collect()}
    assert found == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("x.com", "/de/1", "com/de/", "block"), 4: ("x.com", "/fr", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("bad.net", "/9", None, "block"), 8: ("notexample.org", "/es/", "org/", "allow"), 9: ("good.net", "", None, "allow")}


def test_new_hosts_are_judged_by_the_nearest_known_parent(spark):
    pages = ["http://new.bad.net/1", "http://a.b.good.net/1", "http://fresh.spam/1", "http://new.mixed/1", "http://x.unknown/1", "no scheme"]
    outcomes = [(f"http://h{i % 9}.bad.net/", True) for i in range(90)] + [(f"http://h{i % 9}.good.net/", False) for i in range(900)]
    outcomes += [(f"http://w.site{i % 30}.spam/", True) for i in range(300)] + [(f"http://w.site{i % 30}.mixed/", i % 30 < 18) for i in range(300)]
    found = url_reputation.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"),
                                      spark.createDataFrame(outcomes, "url string, bad boolean")).collect()
    assert [r.verdict for r in sorted(found)] == ["block", "allow", "block", "allow", "allow", "allow"]


def test_domains_below_a_country_are_apart(spark):
    pages = ["http://new.shop.co.uk/", "http://www.fresh.co.uk/", "http://10.0.0.9/", "http://10.0.0.7:80/x"]
    outcomes = [(f"http://h{i % 9}.shop.co.uk/", True) for i in range(200)] + [(f"http://w.site{i % 40}.co.uk/", False) for i in range(800)]
    outcomes += [("http://10.0.0.7/", True)] * 90 + [(f"http://10.0.1.{i % 30}/", False) for i in range(600)]
    found = url_reputation.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"),
                                      spark.createDataFrame(outcomes, "url string, bad boolean")).collect()
    assert [r.verdict for r in sorted(found)] == ["block", "allow", "allow", "block"]


def test_urls_of_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id long, url string")
    outcomes = spark.createDataFrame([], "url string, bad boolean")
    assert [r.verdict for r in url_reputation.judge_urls(pages, outcomes).collect()] == ["allow"]
    assert url_reputation.judge_urls(pages.limit(0), outcomes).count() == 0
