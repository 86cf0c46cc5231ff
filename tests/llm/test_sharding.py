import random
import zlib
from collections import defaultdict

from inmuebla.llm import sharding
from tests.llm.rows import documents, odd_texts, prose


def placed(spark, texts, shards):
    rows = sharding.assign_shards(documents(spark, texts), shards).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 8, zlib.crc32(body))
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows


def test_even_sizes_and_whole_groups(spark):
    rng = random.Random(9)
    texts = [prose(rng, 25) for _ in range(1500)]
    texts += [t for t in texts[:200] for _ in range(3)]
    rows = placed(spark, texts, 6)
    sizes, where = defaultdict(int), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        where[texts[r.doc_id]].add(r.shard)
    assert max(sizes.values()) - min(sizes.values()) <= 3 * max(r.size for r in rows)
    split = sum(len(w) > 1 for w in where.values())
    assert split <= 10


def test_group_larger_than_a_shard(spark):
    rng = random.Random(10)
    texts = ["same text for all of these"] * 2500 + [prose(rng, 8) for _ in range(2500)]
    rows = placed(spark, texts, 8)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= 3 * max(r.size for r in rows)
    hot = {r.shard for r in rows if r.doc_id < 2500}
    assert len(hot) < 8


def test_odd_rows(spark):
    placed(spark, odd_texts(random.Random(11)), 4)
    placed(spark, [], 4)


def test_copies_lie_apart(spark):
    rng = random.Random(6)
    docs = documents(spark, [prose(rng, 12) for _ in range(600)])
    docs = docs.unionByName(docs).unionByName(docs)
    shards = {}
    for r in sharding.assign_shards(docs, shards=3).collect():
        shards.setdefault(r.shard, {})[r.slot] = r.doc_id
    assert sum(map(len, shards.values())) == 1800
    assert all(len({slots[s + i] for i in range(10)}) == 10 for slots in shards.values() for s in range(len(slots) - 9))
