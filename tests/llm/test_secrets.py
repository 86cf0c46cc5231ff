import random

from pyspark.sql import functions as F

from inmuebla.llm import secrets
from tests.llm.rows import documents, odd_texts, prose


def made_up_key(rng, size=32):
    return "".join(rng.choices("0123456789abcdef", k=size))


def test_held_out_accuracy(spark):
    # All keys, paths and names are made up for the test.
    rng = random.Random(23)
    texts, leaked = [], []
    for i in range(400):
        secret = rng.random() < 0.4
        word = (f'{rng.choice(["token", "api_key", "secret"])} = "{made_up_key(rng)}"' if secret else
                rng.choice([f"/usr/share/{prose(rng, 1)}/{prose(rng, 1)}.txt", prose(rng, 6).replace(" ", ""),
                            f"build/{made_up_key(rng, 8)}/{prose(rng, 1)}.html"]))
        texts.append(f"{prose(rng, 20)} {word} {prose(rng, 10)}")
        leaked.append(secret)
    docs = documents(spark, texts)
    labels = spark.createDataFrame(list(enumerate(map(float, leaked))), "id long, label double")
    labelled = secrets.findings(docs.where("doc_id < 200")).join(labels, "id")
    for given in (labelled, None):
        found = {r.doc_id for r in secrets.secrets(docs, given).collect()}
        right = sum((i in found) == leaked[i] for i in range(200, 400))
        assert right >= 190


def test_labels_of_one_kind_drop_no_secrets(spark):
    # All keys are made up for the test.
    rng = random.Random(25)
    for line in ("API_KEY={}", 'token = "{}"'):
        keys = [made_up_key(rng) for _ in range(20)]
        rows = secrets.secrets(documents(spark, [f"{prose(rng, 5)} {line.format(key)}" for key in keys])).collect()
        assert [r.value[-32:] for r in sorted(rows)] == keys and all(r.score is None for r in rows)


def test_every_run_of_a_word_is_a_finding(spark):
    # All keys and addresses are made up for the test.
    a, b, c = (made_up_key(random.Random(seed)) for seed in (26, 27, 28))
    texts = [f'{{"color":"{a}","id":1,"secret":"{b}","note":"{c}"}}', f"see https://example.com/a/long/path?token={a}&x=1", f"{a}"]
    found = secrets.with_features(secrets.findings(documents(spark, texts)), []).collect()
    assert sorted((r.id, r.value, r.named, r.assigned, r.quoted) for r in found) == sorted([
        (0, a, 0, 1, 1), (0, b, 1, 1, 1), (0, c, 0, 1, 1),
        (1, "//example.com/a/long/path", 0, 0, 0), (1, f"token={a}", 1, 1, 0), (2, a, 0, 0, 0)])


def test_odd_rows(spark):
    docs = documents(spark, odd_texts(random.Random(24)))
    assert secrets.secrets(docs).count() == 0
    assert secrets.secrets(documents(spark, [])).count() == 0
    assert secrets.findings(docs.withColumn("text", F.lit("x" * 20))).count() == docs.count()
