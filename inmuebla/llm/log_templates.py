"""Lines that many documents share up to variable fields, found with a log-template tree.

The tree has a fixed depth: lines fall into leaves by their number of tokens and their leading
tokens, in which tokens with digits count as variable. In leaves that several documents reach, a
token's share of the leaf's lines at its position tells constants from variable fields. Leaves can
mix frequent and rare templates, so a line has one template for each level of share among its tokens:
what is as frequent stays, and what is rarer is generalised. All lines of a leaf share the leading
tokens, so some of the others must be constant too. Lines of which a template recurs across
documents are dropped: menus, notices, and generated text that differ in a name or a date only. So
are further copies of a line that two documents or more hold exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inmuebla.llm.ngram_quality import words
from inmuebla.llm.order import SENT_IDS
from inmuebla.session import write_through

VARIABLE = "<*>"


def tree_lines(docs: DataFrame, depth: int, id_col: str, text: str) -> DataFrame:
    """Every line that has a word: ``id``, ``line`` (from 0), its ``tokens`` and its ``leaf``."""
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text, "\n")).alias("line", "content"))
    tokens = lines.select("id", "line", words(F.col("content")).alias("tokens")).where(F.size("tokens") > 0)
    leading = F.transform(F.slice("tokens", 1, depth), lambda t: F.when(t.rlike("[0-9]"), VARIABLE).otherwise(t))
    return tokens.withColumn("leaf", F.xxhash64(F.size("tokens"), leading))


def template_lines(docs: DataFrame, min_documents: int = 10, depth: int = 3, min_constant: float = 0.5,
                   id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to drop: the id, ``line`` number, ``template`` and in how many documents it recurs.

    A template counts from ``min_documents`` documents on, if at least ``min_constant`` of its tokens
    are constant, and a third of those after the ``depth`` leading ones. Null, empty and blank lines are never dropped; rows that share an id count as one
    document.
    """
    lines = tree_lines(docs, depth, id_col, text)
    leaves = write_through(lines.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("_low"), F.max("id").alias("_high"))
                           .where((F.col("n") >= min_documents) & (F.col("_low") != F.col("_high"))).select("leaf", "n"), "shared-leaves")
    # Up to a stated size the leaves go to the lines, so no text is shuffled.
    sent = F.broadcast(leaves) if leaves.count() <= SENT_IDS else leaves
    shared = write_through(lines.join(sent, "leaf", "left_semi"), "shared-lines")
    tokens = shared.select("id", "line", "leaf", F.posexplode("tokens").alias("place", "token"))
    # Each level is a quarter of the share of the one before it.
    level = F.floor(F.log2(F.col("n") / F.col("_count")) / 2).cast("int").alias("level")
    constants = (tokens.where(~F.col("token").rlike("[0-9]")).groupBy("leaf", "place", "token").agg(F.count(F.lit(1)).alias("_count"))
                 .where(F.col("_count") >= min_documents).join(sent, "leaf").select("leaf", "place", "token", level))
    general = tokens.join(constants, ["leaf", "place", "token"], "left").groupBy("id", "line").agg(
        F.array_sort(F.collect_list(F.struct("place", "token", "level"))).alias("t"), F.sort_array(F.collect_list("level")).alias("_levels"),
        F.sort_array(F.collect_list(F.when(F.col("place") >= depth, F.col("level")))).alias("_later"))
    # The levels at which enough tokens are constant: from that of the last token needed on.
    needed = F.greatest(F.ceil(min_constant * F.size("t")).cast("int"), F.lit(1))
    later = F.ceil((F.size("t") - depth) / 3).cast("int")
    least = F.greatest(F.get("_levels", needed - 1), F.when(later > 0, F.get("_later", later - 1)).otherwise(0))
    cuts = general.where((F.size("_levels") >= needed) & (F.size("_later") >= later)).withColumn("_least", least).select(
        "id", "line", "t", F.explode(F.filter(F.array_distinct("_levels"), lambda level: level >= F.col("_least"))).alias("_cut"))
    template = F.transform("t", lambda t: F.when(t["level"] <= F.col("_cut"), t["token"]).otherwise(VARIABLE))
    templates = write_through(cuts.select("id", "line", F.array_join(template, " ").alias("template")).withColumn("_key", F.xxhash64("template")), "line-templates")
    recurring = write_through(templates.select("_key", "id").distinct().groupBy("_key").agg(F.count(F.lit(1)).alias("n_documents"))
                              .where(F.col("n_documents") >= min_documents), "recurring-templates")
    # Keys and counts have a fixed size, so they can go to the lines; a template that a third of all lines have is then no hot key.
    sent = F.broadcast(recurring) if recurring.count() <= SENT_IDS else recurring
    return _one_each(templates.join(sent, "_key"), F.struct("n_documents", "template"), id_col)


def _one_each(found: DataFrame, rank, id_col: str) -> DataFrame:
    """The highest ranking row of each line."""
    return (found.groupBy("id", "line").agg(F.max(rank).alias("_best"))
            .select(F.col("id").alias(id_col), "line", "_best.template", "_best.n_documents"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Copies of lines that two documents or more hold exactly, without the first copy of each.

    Columns are those of ``template_lines``; the first copy is in the document with the smallest id.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text, "\n")).alias("line", "content"))
    lines = lines.withColumn("_key", F.xxhash64("content"))
    copies = lines.groupBy("_key", "id").agg(F.min("line").alias("line")).groupBy("_key").agg(
        F.count(F.lit(1)).alias("n_documents"), F.min(F.struct("id", "line")).alias("_first")).where("n_documents > 1")
    copies = write_through(copies, "repeated-lines")
    found = lines.join(F.broadcast(copies) if copies.count() <= SENT_IDS else copies, "_key").where(F.struct("id", "line") != F.col("_first"))
    return (found.select(F.col("id").alias(id_col), "line", F.array_join(words(F.col("content")), " ").alias("template"), "n_documents")
            .where("template != ''"))


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """All lines to drop, each once: those of recurring templates, and further copies of repeated lines."""
    found = [f.withColumnRenamed(id_col, "id").withColumn("_general", F.lit(general)) for f, general in (
        (template_lines(docs, id_col=id_col, text=text, **options), True), (repeated_lines(docs, id_col, text), False))]
    return _one_each(found[0].unionByName(found[1]), F.struct("_general", "n_documents", "template"), id_col)


def drop_template_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without their recurring lines, all columns kept."""
    lines = recurring_lines(docs, id_col=id_col, text=text, **options)
    dropped = lines.groupBy(id_col).agg(F.collect_set("line").alias("_dropped"))
    kept = F.filter(F.transform(F.split(text, "\n"), lambda content, i: F.when(~F.array_contains("_dropped", i), content)), lambda c: c.isNotNull())
    return (docs.join(dropped, id_col, "left")
            .withColumn(text, F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))).select(docs.columns))
