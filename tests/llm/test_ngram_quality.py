import math
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from inmuebla.llm import ngram_quality
from tests.llm.rows import documents, odd_texts, prose


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            repeated |= {i + k for i in starts for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_code(spark):
    rng = random.Random(19)
    texts = odd_texts(rng) + ["a b\n\na b\n a b\n#*|", "x " * 8, "x " * 9]
    for _ in range(40):
        block = prose(rng, rng.randint(5, 12))
        texts.append(" ".join(rng.choice([block, prose(rng, 5)]) for _ in range(9)))
    rows = ngram_quality.quality_rules(documents(spark, texts), documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == plain(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_keeps_what_resembles_trusted_text(spark):
    rng = random.Random(20)
    phrases = [prose(rng, 5) for _ in range(25)]
    good = [" ".join(rng.sample(phrases, 16)) for _ in range(300)]
    bad = [" ".join(rng.sample(phrases, 16)).replace(" ", "### ") for _ in range(60)]
    docs = documents(spark, good + bad)
    rows = ngram_quality.quality_rules(docs, docs.where("doc_id < 200")).collect()
    assert all(r.kept == (r.doc_id < 300) for r in rows)
    again = ngram_quality.quality_rules(docs, docs.where("doc_id < 200")).collect()
    assert {r.doc_id: r.kept for r in rows} == {r.doc_id: r.kept for r in again}


def buckets_of(text, buckets):
    """Bucket numbers of all words and word pairs, by the hash function that Spark documents."""
    def signed(data, seed=42):
        value = xxh64_intdigest(data, seed)
        return value - (value >> 63 << 64)

    hashes = [signed(w.encode()) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    raw = [h.to_bytes(8, "little", signed=True) for h in [*hashes, 0]]
    pairs = [signed(b, signed(a) % (1 << 64)) for a, b in zip(raw, raw[1:])]
    return [h % buckets for h in hashes + pairs]


@pytest.mark.parametrize("sent", [10**6, 3])
def test_likelihood_ratio_counts_all_trusted_text(spark, monkeypatch, sent):
    monkeypatch.setattr(ngram_quality, "SENT_IDS", sent)
    rng, buckets = random.Random(21), 50
    texts = odd_texts(rng)[:10] + [prose(rng, rng.randint(1, 60)) for _ in range(60)]
    docs = documents(spark, texts)
    trusted = docs.where("doc_id % 3 = 0")
    raw, good = Counter(), Counter()
    for i, text in enumerate(texts):
        raw.update(buckets_of(text, buckets))
        good.update(buckets_of(text, buckets) if i % 3 == 0 else [])
    weight = [math.log((good[b] + 1) / (good.total() + buckets)) - math.log((raw[b] + 1) / (raw.total() + buckets)) for b in range(buckets)]
    for r in ngram_quality.quality_rules(docs, trusted.union(trusted), buckets=buckets).collect():
        own = buckets_of(texts[r.doc_id], buckets)
        assert r.score == pytest.approx(sum(weight[b] for b in own) / len(own) if own else 0.0, abs=1e-9)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert ngram_quality.quality_rules(none, none).count() == 0
    assert ngram_quality.quality_rules(documents(spark, ["one " * 30, None]), none).count() == 2
