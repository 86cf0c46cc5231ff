import random
from itertools import combinations

import xxhash

from inmuebla.llm import simhash
from tests.llm.rows import documents, odd_texts, prose


def plain_fingerprint(text, n=4):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    """Smallest reachable id of each id, by plain flooding."""
    found = {}
    for i in sorted(prints):
        if i not in found:
            queue = [i]
            found[i] = i
            while queue:
                at = queue.pop()
                for j in prints:
                    if j not in found and (prints[at] ^ prints[j]).bit_count() <= bits:
                        found[j] = i
                        queue.append(j)
    return found


def test_matches_all_pairs(spark):
    rng = random.Random(1)
    texts = odd_texts(rng)
    for _ in range(12):
        words = prose(rng, 300).split()
        for _ in range(5):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = "changed"
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == components(prints, 4)


def test_index_terms_cover_every_close_pair():
    for bits in range(8):
        masks = simhash.index_terms(bits)
        for changed in combinations(range(8), bits):
            differ = sum(0x80 << 8 * p for p in changed)
            assert any(m % 2**64 & differ == 0 for m in masks)


def test_hot_terms_lose_no_link(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(200)}
    centre = rng.getrandbits(64)
    for _ in range(300):
        prints.add(centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))}))
    signed = {i: p for i, p in enumerate(sorted(prints))}
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in signed.values()], "fingerprint long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.fingerprint_links(table, 4, hot_term=5).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    reach = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(reach[a], reach[b])
            changed |= (reach[a], reach[b]) != (low, low)
            reach[a] = reach[b] = low
    best = components(signed, 4)
    assert reach == {signed[i]: signed[c] for i, c in best.items()}


def test_keeps_one_of_each_group(spark):
    rng = random.Random(3)
    text = prose(rng, 200)
    docs = documents(spark, [text, text + " end", prose(rng, 200), text, None, ""])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
