import random

from inmuebla.llm import inner_passages
from tests.llm.rows import documents, odd_texts, prose


def test_finds_every_embedded_passage(spark):
    rng = random.Random(21)
    texts, holds = [], {}
    for i in range(40):
        passage = prose(rng, rng.choice([50, 51, 75, 300])).split()
        for _ in range(rng.randint(2, 4)):
            before, after = prose(rng, rng.randint(0, 90)), prose(rng, rng.randint(0, 90))
            holds[len(texts)] = (i, " ".join(passage))
            texts.append(f"{before}\t ñ {rng.choice([' ', chr(10)]).join(passage)}  {after}".replace("ba", "BA" if i % 2 else "ba"))
    clean = len(texts)
    texts += [prose(rng, 400) for _ in range(40)]
    rows = inner_passages.inner_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in rows} == set(range(clean))
    complete = set()
    for r in rows:
        i, passage = holds[r.doc_id]
        copies = [d for d, (j, _) in holds.items() if j == i]
        assert " ".join(texts[r.doc_id][r.start:r.end].lower().split()) in passage
        assert r.n_documents <= len(copies)
        if r.n_documents == len(copies):
            complete.add(r.doc_id)
            assert r.removed == (r.doc_id != min(copies))
    assert complete == set(range(clean))


def test_every_copy_inside_one_document(spark):
    rng = random.Random(23)
    passage = prose(rng, 60).split()
    # One document quotes a part first and holds all of it twice later on.
    parts = [prose(rng, 40), " ".join(passage[:30]), prose(rng, 70), " ".join(passage), prose(rng, 80), " ".join(passage), prose(rng, 20)]
    texts = [" ".join(parts), " ".join([prose(rng, 33), *passage, prose(rng, 44)])]
    rows = inner_passages.inner_passages(documents(spark, texts)).collect()
    for number, text in enumerate(texts):
        starts = [i for i in range(len(text)) if text.startswith(" ".join(passage), i)]
        found = [r for r in rows if r.doc_id == number]
        assert len(found) == len(starts) == 2 - number
        for start in starts:
            assert any(start <= r.start and r.end <= start + len(" ".join(passage)) for r in found)


def test_one_word_over_and_over(spark):
    rows = inner_passages.inner_passages(documents(spark, ["na " * 5000, "so " + "na " * 3001])).collect()
    assert sorted((r.doc_id, r.n_documents) for r in rows) == [(0, 2), (1, 2)]
    assert all(r.end - r.start > 8800 for r in rows)  # the shorter run, less half a passage at either end


def test_odd_rows(spark):
    rows = inner_passages.inner_passages(documents(spark, odd_texts(random.Random(22)))).collect()
    assert sorted((r.doc_id, r.n_documents, r.removed) for r in rows) == [(4, 3, False), (5, 3, True), (6, 3, True)]
    assert inner_passages.inner_passages(documents(spark, [])).count() == 0
