"""Secrets in texts: long tokens, of which a random forest removes the false positives.

Every long run of key-like characters is a finding. A random forest over a finding's length, character
transitions, dictionary coverage, path signs and neighbouring words, trained on labelled findings,
decides which are secrets. All of it runs as column expressions and Spark's own learner.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inmuebla.llm.ngram_quality import let, words
from inmuebla.session import write_through

VALUE = r"[A-Za-z0-9+/_=.-]{16,}"

#: A key-like run with what precedes it; the last run of a word takes the rest too.
PIECE = f"(?s).*?{VALUE}+(?:(?!.*?{VALUE}).*)?"
CREDENTIAL = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|private.?key|auth|credential|bearer)"

#: Labelled findings that the forest is trained on at most; a hash of the finding picks them.
MAX_TRAINING_ROWS = 20_000

#: The most frequent words of the corpus, which make up its dictionary.
DICTIONARY_WORDS = 500

FEATURES = ("length", "digits", "upper", "transitions", "covered", "path", "named", "assigned", "quoted")


def findings(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every key-like run of 16 characters or more, and its neighbours.

    Columns: ``id``, ``place`` (word number from 0), ``word`` (the run's part of it), ``value``,
    ``before``, ``after``. What stands before a run is the name it is assigned to in the same word, or
    else, for a word's first run, the two words before.
    """
    def near(w):
        long = F.filter(F.transform(w, lambda word, i: F.when(F.length(word) >= 16, i)), lambda i: i.isNotNull())
        return F.transform(long, lambda i: F.struct(
            i.alias("place"), w[i].alias("word"), F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1)).alias("before"),
            F.coalesce(F.get(w, i + 1), F.lit("")).alias("after")))

    found = docs.select(F.col(id_col).alias("id"), F.explode(let(words(F.col(text)), near)).alias("f")).select("id", "f.*")
    pieces = F.when(F.col("word").rlike(VALUE), F.regexp_extract_all("word", F.lit(PIECE), F.lit(0)))
    runs = found.select("id", "place", "before", "after", F.posexplode(pieces).alias("_run", "word"))
    runs = runs.withColumn("value", F.regexp_extract("word", VALUE, 0))
    lead = F.left("word", F.position("value", "word") - 1)
    # The name is near: a bounded part keeps the search linear in long words.
    runs = runs.withColumn("_own", F.regexp_extract(F.right(lead, F.lit(80)), "[^,;&?{]*$", 0))
    name = F.when(F.col("value").startswith("//"), "").otherwise(F.regexp_replace("_own", "[\"'`\\\\]+$", ""))
    first = F.col("_run") == 0
    return runs.select(
        "id", "place", F.when(first, F.col("word")).otherwise(F.concat("_own", F.substr("word", F.length(lead) + 1))).alias("word"),
        F.when(first & ~name.rlike("[=:]$"), F.col("before")).otherwise(name).alias("before"), "after", "value")


def dictionary(docs: DataFrame, text: str = "text", size: int = DICTIONARY_WORDS) -> list[str]:
    """The ``size`` most frequent words of three letters or more, over all documents."""
    every = docs.select(F.explode(words(F.col(text))).alias("word")).where(F.col("word").rlike("^[A-Za-z]{3,12}$"))
    top = every.groupBy(F.lower("word").alias("word")).count().orderBy(F.desc("count"), "word").limit(size)
    return [r.word for r in top.collect()]


def with_features(found: DataFrame, known: list[str]) -> DataFrame:
    """Add the columns of ``FEATURES``; ``known`` are the words of the dictionary."""
    value, length = F.col("value"), F.length("value")
    left = F.regexp_replace(F.lower(value), "|".join(sorted(known, key=lambda w: (-len(w), w))) or "$", "")
    columns = {
        "length": F.log(length),
        "digits": F.regexp_count(value, F.lit("[0-9]")) / length,
        "upper": F.regexp_count(value, F.lit("[A-Z]")) / length,
        "transitions": F.regexp_count(value, F.lit("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])")) / length,
        "covered": 1 - F.length(left) / length,
        "path": F.col("word").rlike(r"://|^[./~]|/.*/|\.[a-z]{2,4}$"),
        "named": F.concat_ws(" ", "before", F.regexp_replace("word", "[=:].*", "")).rlike(CREDENTIAL),
        "assigned": F.col("before").rlike("[=:]$") | F.col("word").rlike("^[A-Za-z_-]+[=:][^/]"),
        "quoted": F.col("word").rlike("[\"'`]"),
    }
    return found.withColumns({name: column.cast("double") for name, column in columns.items()})


def plain_labels(featured: DataFrame) -> DataFrame:
    """Label the findings whose nature is plain: 1 for a quoted mixture of digits and letters that is
    assigned to a credential's name, 0 for one without digits or without letters, null for the rest."""
    secret = (F.col("named") + F.col("assigned") + F.col("quoted") == 3) & F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    return featured.withColumn("label", F.when(secret, 1.0).when(~(F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")), 0.0))


def train(labelled: DataFrame, trees: int = 30, depth: int = 6) -> RandomForestClassificationModel | None:
    """A forest on findings with features and a 0/1 ``label``; none if the labels aren't of both kinds."""
    # Each kind has half of the places, so that rare secrets are not crowded out.
    order = F.xxhash64("value", "id", "place")
    kinds = [labelled.where(F.col("label") == k).orderBy(order, "id", "place").limit(MAX_TRAINING_ROWS // 2) for k in (0, 1)]
    sample = write_through(kinds[0].unionByName(kinds[1]).select("label", *FEATURES), "labelled-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample))


def secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per secret: the id, ``place`` (word number), ``value`` and the forest's ``score``.

    ``labelled`` holds findings with a 0/1 ``label``; without it, findings of plain nature are the
    labels. If these are all alike, no forest can be trained: all findings but those without digits or
    without letters are returned, with a null ``score``.
    Null and empty texts have no findings; repeated rows each have theirs.
    """
    known = dictionary(docs, text)
    found = write_through(with_features(findings(docs, id_col, text), known), "findings")
    model = train(plain_labels(found) if labelled is None else with_features(labelled, known))
    if model is None:
        kept = plain_labels(found).where("label is null or label = 1")
        return kept.select(F.col("id").alias(id_col), "place", "value", F.lit(None).cast("double").alias("score"))
    scored = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found))
    return (scored.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= threshold)
            .select(F.col("id").alias(id_col), "place", "value", "score"))
