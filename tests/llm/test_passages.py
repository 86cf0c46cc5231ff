import random

from inmuebla.llm import passages
from tests.llm.rows import documents, odd_texts, prose


def plain_groups(paragraphs, similarity=0.8):
    """Components of paragraphs by all-pairs Jaccard similarity of five-word shingles."""
    sets = [frozenset(tuple(p.lower().split()[i:i + 5]) for i in range(len(p.split()) - 4)) for p in paragraphs]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return group


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(passages, "CLUSTER_ROWS", 7)
    rng = random.Random(17)
    shared = [prose(rng, 55) for _ in range(6)]
    texts = []
    for i in range(60):
        lines = [prose(rng, 60)]
        for s in rng.sample(shared, 2):
            words = s.split()
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(55)] = "changed"
            lines.insert(rng.randint(0, 1), " ".join(words).upper() if i % 9 == 0 else " ".join(words))
        texts.append("\n".join([*lines, "short line", ""]))
    texts += [shared[0] + "\n" + shared[0], None]
    where = [(d, p, line) for d, t in enumerate(texts) for p, line in enumerate((t or "").split("\n")) if len(line.split()) >= 50]
    group = plain_groups([line for _, _, line in where])
    members = {}
    for (d, p, _), g in zip(where, group):
        members.setdefault(g, []).append((d, p))
    best = {g: m for g, m in members.items() if len({d for d, _ in m}) > 1}
    got = {}
    for r in passages.repeated_passages(documents(spark, texts)).collect():
        got.setdefault(r.passage_id, []).append((r.doc_id, r.place))
        assert texts[r.doc_id][r.start:r.end] == texts[r.doc_id].split("\n")[r.place]
        assert r.removed == ((r.doc_id, r.place) != min(next(m for m in best.values() if (r.doc_id, r.place) in m)))
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, best.values()))


def test_near_copies_over_short_lines(spark):
    rng = random.Random(19)
    passage = [prose(rng, rng.randint(8, 20)) for _ in range(30)]
    texts = []
    for _ in range(2):
        lines = [prose(rng, rng.randint(5, 20)) for _ in range(rng.randint(3, 9))]
        changed = [" ".join([*line.split()[:-1], "other"]) if i % 6 == 0 else line for i, line in enumerate(passage)]
        texts.append("\n".join([*lines, *(changed if texts else passage), prose(rng, 9)]))
    texts.append("\n".join(prose(rng, 12) for _ in range(40)))
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    for number in (0, 1):
        found = [r for r in rows if r.doc_id == number]
        assert sum(len(texts[number][r.start:r.end].split()) for r in found) > 0.6 * sum(len(line.split()) for line in passage)
        assert all(r.removed == (number == 1) for r in found)
    assert all(r.doc_id < 2 for r in rows)


def test_odd_rows(spark):
    texts = odd_texts(random.Random(18))
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.removed) for r in rows) == [(4, False), (5, True), (6, True)]
    assert passages.repeated_passages(documents(spark, [])).count() == 0
