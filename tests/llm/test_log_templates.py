import random

from inmuebla.llm import log_templates
from tests.llm.rows import documents, odd_texts, prose


def test_drops_lines_that_differ_in_fields(spark):
    rng = random.Random(21)
    texts = []
    for i in range(40):
        lines = [prose(rng, 12), f"Posted on {i} March by {prose(rng, 1)} in the news section", prose(rng, 9)]
        if i < 12:
            lines.append("All rights reserved")
        texts.append("\n".join(lines + [""]))
    texts += ["All rights withheld", "\n\n", None, "Posted on"]
    docs = documents(spark, texts)
    rows = log_templates.template_lines(docs).collect()
    assert sorted((r.doc_id, r.line) for r in rows) == sorted([(i, 1) for i in range(40)] + [(i, 3) for i in range(12)])
    assert {(r.template, r.n_documents) for r in rows} == {
        ("Posted on <*> March by <*> in the news section", 40), ("All rights reserved", 12)}
    cleaned = log_templates.drop_template_lines(docs)
    assert cleaned.columns == docs.columns
    got = {r.doc_id: r.text for r in cleaned.collect()}
    for i, text in enumerate(texts):
        lines = text.split("\n") if text is not None else None
        assert got[i] == (text if i >= 40 else "\n".join(c for n, c in enumerate(lines) if n != 1 and not (n == 3 and i < 12)))


def test_keeps_lines_that_share_only_their_opening(spark):
    rng = random.Random(25)
    texts = [f"He went to {prose(rng, 3)}" for _ in range(60)] + [f"He went to {prose(rng, 1)}" for _ in range(60)]
    assert log_templates.template_lines(documents(spark, texts)).count() == 0


def test_recurring_field_values_stay_variable(spark):
    texts = [f"Logged in as name{chr(97 + i)} from city{chr(97 + j)}" for i in range(20) for j in range(20)]
    # A rarer template in the same leaf.
    texts += [f"Logged in as guest until {word}" for word in prose(random.Random(23), 12).split()]
    rows = log_templates.template_lines(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert {r.template for r in rows if r.doc_id < 400} == {"Logged in as <*> from <*>"}


def test_keeps_the_first_copy_of_repeated_lines(spark):
    rng = random.Random(24)
    line, alone = prose(rng, 9), prose(rng, 9)
    docs = documents(spark, [prose(rng, 5), f"{prose(rng, 5)}\n{line}", f"{line}\n\n{prose(rng, 5)}\n{line}", f"{alone}\n\n{alone}"])
    assert sorted(log_templates.recurring_lines(docs).collect()) == [(2, 0, line, 2), (2, 3, line, 2)]


def test_odd_rows(spark):
    docs = documents(spark, odd_texts(random.Random(22)))
    assert log_templates.template_lines(docs).count() == 0
    assert {r.doc_id for r in log_templates.template_lines(docs, min_documents=2).collect()} == {4, 5}
    assert log_templates.template_lines(documents(spark, [])).count() == 0
