"""Chains of next links, compared with following them one by one."""

import random

from inmuebla.operators import chains


def plain_chains(links):
    out = set()
    for start in links.keys() - set(links.values()):
        seen, at = [], start
        while at in links and at not in seen:
            seen.append(at)
            at = links[at]
        out |= {(start, place, item) for place, item in enumerate(seen, 1)}
    return out


def found(spark, links):
    table = spark.createDataFrame(list(links.items()), "url string, next string")
    return {tuple(r) for r in chains.ordered_chains(table, "url", "next").select("start", "place", "url").collect()}


def test_long_chain_and_loops(spark):
    links = {f"p{i}": f"p{i + 1}" for i in range(1000)}  # p1000 is not stored
    links |= {"in": "a", "a": "b", "b": "c", "c": "a"}  # a chain that runs into a loop
    links |= {"x": "y", "y": "x", "self": "self", "alone": None, "lost": "not stored"}
    got = found(spark, links)
    assert got == plain_chains(links)
    assert ("p0", 1000, "p999") in got and ("in", 4, "c") in got and not any(s in "xy" for s, *_ in got)


def test_chains_that_meet(spark):
    rng = random.Random(5)
    links = {str(i): rng.choice([None, *(str(rng.randint(0, 130)) for _ in range(6))]) for i in range(120)}
    assert found(spark, links) == plain_chains(links)
    assert found(spark, {}) == set()
