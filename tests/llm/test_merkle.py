import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from inmuebla.llm import merkle
from tests.llm.rows import SCHEMA, odd_texts, prose


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of hashes, and the siblings of each on its way there."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
    root, above = plain_tree([digest(*run) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1:])), *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def plain_manifest(rows):
    """Sorted (id, leaf, subroot, root, proof) of (id, text, lang, source, n_chars, ...) rows."""
    groups = {}
    for i, text, lang, source, n_chars, *_ in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n_chars, text)]
        groups.setdefault(source, []).append((i, digest(*fields)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, leaf in sorted(groups[name])]) for name in names]
    root, above = plain_tree([top for top, _ in trees]) if trees else (None, [])
    return sorted((i, leaf, top, root, own + upper) for name, (top, proofs), upper in zip(names, trees, above)
                  for (i, leaf), own in zip(sorted(groups[name]), proofs))


@pytest.mark.parametrize("sizes", [[1], [2], [16], [17], [256, 257, 3], [4097, 1, 16, 240], [1] * 300])
def test_equals_a_plain_tree(spark, sizes):
    rng = random.Random(str(sizes))
    names = [None, "", "é", "z", "Z", "=", "a b", *(f"s{i}" for i in range(300))]
    rows = [(name, rng.choice([None, rng.randint(0, 9)])) for name, size in zip(names, sizes) for _ in range(size)]
    rng.shuffle(rows)
    rows = [(i, rng.choice([None, "", prose(rng, 3)]), rng.choice([None, "en"]), name, n, 7, "x", 3) for i, (name, n) in enumerate(rows)]
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA))
    got = found.withColumn("folded", merkle.folded_root("leaf")).withColumn("siblings", merkle.proof_hash()).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == plain_manifest(rows)
    assert all(r.folded == r.root for r in got)
    assert all(r.siblings == digest(*[s for level in r.proof for s in level]) for r in got)


def test_a_changed_row_no_longer_fits(spark):
    rows = [(i, text, "en", "ab"[i % 2], None, 7, "x", 3) for i, text in enumerate(odd_texts(random.Random(3)))]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = merkle.leaf_hash("doc_id", "source", "lang", "n_chars", F.concat("text", F.when(F.col("doc_id") == 4, ".").otherwise("")))
    found = merkle.manifest(docs.withColumn("now", changed), keep=["now", "row"]).withColumn("folded", merkle.folded_root("now"))
    assert found.columns[:3] == ["doc_id", "now", "row"]
    assert [r.doc_id for r in found.where("folded <> root").collect()] == [4]


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(i, "same", None, "a", 4, 7, "x", 3) for i in [None, None, 1, 1, 1]] + [(1, "other", None, "a", 5, 7, "x", 3)]
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA)).withColumn("folded", merkle.folded_root("leaf")).collect()
    assert len(found) == 6 and all(r.folded == r.root for r in found)
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
