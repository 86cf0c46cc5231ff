import random
import re

from inmuebla.llm import decontaminate
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, window=13):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[start:start + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_matches_plain_search(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, rng.choice([5, 13, 14, 40]))) for i in range(9)]
    items += [(9, None), (10, ""), (11, "the the the"), (12, items[3][1]), (3, items[3][1]), (13, "la la " * 12)]
    texts = odd_texts(rng)[:10]
    for i in range(40):
        item = rng.choice(items[:9])[1].split()
        cut = rng.randint(0, max(0, len(item) - 13))
        texts.append(" ".join([prose(rng, 30), ", ".join(item[cut:cut + rng.randint(10, 30)]).upper(), prose(rng, rng.randint(0, 900))]))
    texts += ["la " * 500, None]
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (decontaminate.BLOCK_WORDS, 60):
        got = decontaminate.contamination(documents(spark, texts), table, block_words=block_words).collect()
        assert len(got) == len(texts)
        for r in got:
            n, hit, found = plain(texts[r.doc_id], items)
            assert (r.n_words, r.n_hit, r.items, r.n_items) == (n, hit, found, len(found))
            assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_proximity_matches_hold_most_words(spark):
    rng = random.Random(5)
    item = prose(rng, 13).split()
    changed = [*item[:4], "other", *item[5:]]
    docs = documents(spark, [prose(rng, 20) + " " + " ".join(changed) + " " + " ".join(item)])
    _, found = decontaminate.search(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"), near_words=12)
    assert {(r.start, r.exact) for r in found.collect()} >= {(33, True)}
    assert all(r.start in (20, 33) for r in found.collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    rows = decontaminate.contamination(documents(spark, ["one two", None]), none).collect()
    assert [(r.n_hit, r.contaminated) for r in rows] == [(0, False)] * 2
    assert decontaminate.contamination(documents(spark, []), none).count() == 0


def test_drops_only_contaminated(spark):
    rng = random.Random(6)
    item = prose(rng, 20)
    docs = documents(spark, [item, prose(rng, 50), item + " " + prose(rng, 500), None])
    kept = decontaminate.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
