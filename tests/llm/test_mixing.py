import random

from pyspark.sql import functions as F

from inmuebla.llm import mixing
from tests.llm.rows import documents, odd_texts, prose


def plain_targets(sizes, weights=(1, 2, 3), most=3.0):
    """Targets by resharing what is above the limits, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = float(sum(sizes.values())), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in open_}
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= above
    return target


def test_words_near_targets(spark):
    rng = random.Random(7)
    texts = odd_texts(rng)[:9] + [prose(rng, rng.randint(1, 60)) for _ in range(3000)]
    sources = ["big"] * 9 + ["b", "ä", "Z", None, "tiny"]
    docs = documents(spark, texts, sources).withColumn("source", F.when(F.col("source") != "tiny", F.col("source")).when(F.col("doc_id") < 300, "tiny").otherwise("big"))
    rows = mixing.mixture_counts(docs).collect()
    assert len(rows) == len(texts)
    names = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    sizes, taken, target = {}, {}, {}
    for r in rows:
        s = names[r.id]
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.taken
        target[s] = r.target
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size) and len(r.copies) * r.size == r.taken
    assert all(r.source_size == sizes[names[r.id]] for r in rows)
    best = plain_targets(sizes)
    for s in sizes:
        assert abs(target[s] - best[s]) < 1e-6 * best[s] + 1e-6
        assert abs(taken[s] - target[s]) <= 60
    assert sorted(mixing.mixture_counts(docs).collect()) == sorted(rows)


def test_shards_get_even_blocks(spark):
    sources = spark.createDataFrame([("a", 1000, 900.0, int(0.9 * 2**63)), ("b", 500, 1500.0, -1), (None, 10, 10.0, -1)],
                                    "source string, source_size long, target double, bound long")
    dealt = {r.source: r.dealt for r in mixing.shard_blocks(sources, 6, 600).collect()}
    counts = [sum(list(d).count(s) for d in dealt.values()) for s in range(6)]
    assert max(counts) - min(counts) <= 3
    assert all(set(dealt[s]) == set(range(6)) for s in ("a", "b"))


def test_shards_get_even_shares_of_every_source(spark):
    # The targets take a small part of the big source only, and the small one more than twice.
    rng = random.Random(9)
    docs = documents(spark, [prose(rng, 3) for _ in range(12_000)], ["a"] * 11 + ["b"])
    mixed = mixing.mix(docs, weights=(1, 2), share=0.3, shards=4)
    words = {(r.source, r.mix_shard): r.n for r in mixed.groupBy("source", "mix_shard").agg(F.sum(mixing.word_count("text")).alias("n")).collect()}
    for source in "ab":
        shares = [words[source, s] for s in range(4)]
        assert max(shares) < 1.25 * min(shares)


def test_mixture_rows(spark):
    rng = random.Random(8)
    docs = documents(spark, [prose(rng, 20) for _ in range(400)] + [None], ["a", "b", "c"])
    counts = {r.id: len(r.copies) for r in mixing.mixture_counts(docs).collect()}
    mixed = mixing.mix(docs)
    assert mixed.columns == [*docs.columns, "mix_shard"]
    got = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert got == {i: n for i, n in counts.items() if n}


def test_nothing_to_mix(spark):
    assert mixing.mixture_counts(documents(spark, [])).count() == 0
    assert [r.taken for r in mixing.mixture_counts(documents(spark, [None, ""])).collect()] == [0, 0]
