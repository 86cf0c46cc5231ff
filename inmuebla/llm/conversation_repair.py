"""Repair of conversations whose turns break the order: an optional system turn, then user and assistant in turn.

Every turn becomes one symbol for its role and its fault. The cheapest edits that make a conversation
well formed follow from transfer matrices: for each pair of states (what was said last, before and
after a stretch of turns) the least cost, in min-plus algebra. The symbol strings of all conversations
are compressed with Re-Pair, which names frequent pairs of neighbouring symbols; each rule gets one
matrix, made from those of its two halves, with a rope that leads to the edits behind every entry.
Conversations are then evaluated over rules instead of turns, so what they share is worked out once.

Of the edits in one entry only the cost and their alphabetical rank among the entries with the same
start are kept. That is enough to break ties, as two edit strings from one start that cover the same turns
differ before either ends.

Turns are ordered by ranges that may split a conversation, and handled in short blocks. Only the
symbols and edits of a conversation, a letter for each turn, come together in one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inmuebla.session import write_through

#: Costs of inserting an empty turn, changing a role, deleting a turn, and keeping a truncated one.
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1

#: What was said last. A conversation may end at the start or after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
TURN_AFTER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Cost and edits that complete a conversation from each state. Small letters stand for assistant turns.
ENDINGS = {START: (0, ""), SYSTEM: (2 * INSERT, "Ii"), USER: (INSERT, "i"), ASSISTANT: (0, "")}

#: Turns of a conversation that are handled together, as a power of two.
BLOCK_BITS = 8
#: Re-Pair rules per pass over the symbol strings, and passes. Rules save work; results don't depend on them.
PASS_RULES, PASSES = 16, 8

# A symbol is the small first letter of the role, or "o" for other roles, in capitals if the turn is
# truncated; blank and repeated turns must go and are all "x".
ROLES = "sua"


def _ranked(entries: dict[int, tuple]) -> dict[int, tuple[int, int, object]]:
    """End state -> (cost, order, rope) with each order replaced by its rank."""
    order = sorted(entries, key=lambda end: entries[end][1])
    return {end: (entries[end][0], order.index(end), entries[end][2]) for end in entries}


def turn_matrix(symbol: str) -> list[dict[int, tuple]]:
    """For each start state, the cheapest edits up to and with one turn: end state -> (cost, rank, edits)."""
    rows = []
    for start in range(4):
        best, at, before, paid = {}, start, "", 0
        for _ in range(3):  # no state is worth passing twice, so at most two turns are inserted
            after = TURN_AFTER[at]
            options = [("D", at, DELETE)]
            if symbol != "x":
                late = TRUNCATED * symbol.isupper()
                options.append(("R" if after == USER else "r", after, REROLE + late))
                says = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower())
                if says == after or says == SYSTEM and at == START:
                    options.append(("K", says, late))
            for letter, end, cost in options:
                edits = before + letter
                best[end] = min(best.get(end, (1 << 60,)), (paid + cost, edits.upper(), edits))
            before, paid, at = before + ("I" if after == USER else "i"), paid + INSERT, after
        rows.append(_ranked(best))
    return rows


def follow(row: dict[int, tuple], matrix: list[dict[int, tuple]]) -> dict[int, tuple]:
    """Min-plus product of one row with a matrix; the rope of an entry is the state between the two."""
    best = {}
    for middle, (cost, rank, _) in row.items():
        for end, (more, below, _) in matrix[middle].items():
            best[end] = min(best.get(end, (1 << 60,)), (cost + more, (rank, below), middle))
    return _ranked(best)


class Grammar:
    """Re-Pair rules in the order they were made, each with its transfer matrix."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = rules  # (symbol, the two symbols that it stands for)
        self.halves = dict(rules)
        self.matrices = {symbol: turn_matrix(symbol) for symbol in "xsuaoSUAO"}
        for symbol, (left, right) in rules:
            self.matrices[symbol] = [follow(row, self.matrices[right]) for row in self.matrices[left]]

    def edits(self, symbol: str, start: int, end: int) -> str:
        """The edits that the rope of an entry leads to."""
        parts, todo = [], [(symbol, start, end)]
        while todo:
            symbol, start, end = todo.pop()
            rope = self.matrices[symbol][start][end][2]
            if symbol in self.halves:
                left, right = self.halves[symbol]
                todo += [(right, rope, end), (left, start, rope)]
            else:
                parts.append(rope)
        return "".join(parts)

    def repair(self, blocks: tuple[str, ...]) -> tuple[int, list[str]]:
        """Least cost for a conversation given as blocks of symbols, and the edits of each block."""
        packed = []
        for block in blocks:
            for symbol, pair in self.rules:
                block = block.replace(pair, symbol)
            packed.append(block)
        row, ropes = {START: (0, 0, None)}, []
        for symbol in "".join(packed):
            row = follow(row, self.matrices[symbol])
            ropes.append({end: entry[2] for end, entry in row.items()})
        cost, _, at = min((cost + ENDINGS[end][0], rank, end) for end, (cost, rank, _) in row.items())
        found, tail = [], ENDINGS[at][1]
        for block in reversed(packed):
            parts = [tail]
            for symbol in reversed(block):
                before = ropes.pop()[at]
                parts.append(self.edits(symbol, before, at))
                at = before
            found.append("".join(reversed(parts)))
            tail = ""
        return cost, found[::-1]


def learn_grammar(symbols: DataFrame, column: str) -> Grammar:
    """Re-Pair over all strings of ``column``: each pass names up to 16 frequent pairs that cannot overlap."""
    strings = write_through(symbols.groupBy(F.col(column).alias("s")).agg(F.count(F.lit(1)).alias("n")).where(F.length("s") > 1), "symbol-strings")
    rules = []
    for turn in range(PASSES):
        at = F.explode(F.sequence(F.lit(1), F.length("s") - 1))
        pairs = (strings.where(F.length("s") > 1).select("s", "n", at.alias("at")).groupBy(F.substring("s", F.col("at"), F.lit(2)).alias("pair"))
                 .agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").limit(4 * PASS_RULES).collect())
        lefts, rights, new = set(), set(), []
        for left, right in (r.pair for r in pairs):
            if len(new) < PASS_RULES and left != right and left not in rights and right not in lefts:
                lefts.add(left)
                rights.add(right)
                new.append((chr(0xE000 + len(rules) + len(new)), left + right))
        if not new:
            break
        rules += new
        packed = F.col("s")
        for symbol, pair in new:
            packed = F.replace(packed, F.lit(pair), F.lit(symbol))
        if turn < PASSES - 1:
            strings = write_through(strings.select(packed.alias("s"), "n"), "symbol-strings")
    return Grammar(rules)


def _in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Stored turns in order: ``conv``, ``turn``, ``role``, ``text``, ``key`` (role and text), ``at``, ``range``, ``block``."""
    rows = turns.select(F.struct(F.col(conversation).alias("id")).alias("conv"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    rows = rows.withColumn("key", F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    rows = rows.withColumn("_tie", F.monotonically_increasing_id())
    order = ["conv", "turn", "role", "key", "_tie"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_through(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("_tie")
                         .withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.spark_partition_id())
                         .withColumn("block", F.shiftright("at", BLOCK_BITS)), "ordered-turns")


def _faults(rows: DataFrame) -> DataFrame:
    """Each turn's first ``fault``, if any, and its ``initial``; texts stay behind."""
    solid = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    marks = rows.select("conv", "turn", "key", "at", "range", "block", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"), solid.alias("last"))
    # The first place of a role and text is found per range and then among ranges, so that a turn
    # that a long conversation repeats all the time does not bring its rows together.
    places = marks.groupBy("conv", "key", "range").agg(F.min("at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    same = Window.partitionBy("conv", "key")
    places = places.withColumn("_n", F.sum("_n").over(same)).withColumn("_first", F.min("_first").over(same)).where("_n > 1")
    fault = (F.when(F.col("last") == "", "blank").when(F.col("at") > F.col("_first"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return (marks.join(places.drop("_n"), ["conv", "key", "range"], "left")
            .select("conv", "turn", "at", "block", "initial", fault.alias("fault")))


def _symbol() -> Column:
    known = F.when(F.col("initial").isin(*ROLES), F.col("initial")).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits of every conversation, and apply them.

    Returns two tables. The report has one row per conversation: its id, ``gaps`` (turn numbers that are
    missing), the turns whose first fault is ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (no closing sign at the end), ``illegal`` neighbours, the ``cost`` and the edits in
    ``audit``: K keeps a turn, R gives it another role, D deletes it, I inserts an empty one. Of equally
    cheap edits the alphabetically first are taken. The second table has the repaired turns: id,
    ``place`` (their order), ``role`` and ``text``.

    Turns follow by number, null numbers first, then by role and text. A null role or text counts as
    one space, so such a text is blank and such a role must change. Null ids form one conversation;
    other columns are ignored; texts of any length are read whole. An empty table gives empty ones.
    """
    rows = _in_order(turns, conversation, turn, role, text)
    letters = F.array_sort(F.collect_list(F.struct("at", _symbol().alias("symbol"), "initial")))
    faults = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    blocks = write_through(_faults(rows).groupBy("conv", "block").agg(letters.alias("_l"), *faults)
                           .select("conv", "block", F.array_join("_l.symbol", "").alias("symbols"), F.array_join("_l.initial", "").alias("initials"),
                                   "blank", "duplicate", "truncated"), "turn-symbols")
    rules = learn_grammar(blocks, "symbols").rules

    @F.pandas_udf("cost long, edits array<string>")
    def cheapest(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shared = lru_cache(10_000)(Grammar(rules).repair)
        for column in columns:
            yield pd.DataFrame([shared(tuple(own)) for own in column], columns=["cost", "edits"])

    parts = F.array_sort(F.collect_list(F.struct("block", "symbols", "initials")))
    # Every neighbour pair but the lawful ones, which a look-ahead counts with overlaps.
    initials = F.array_join("_parts.initials", "")
    illegal = F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    whole = write_through(blocks.groupBy("conv").agg(parts.alias("_parts"), *[F.sum(k).alias(k) for k in ("blank", "duplicate", "truncated")])
                          .withColumn("_found", cheapest("_parts.symbols"))
                          .select("conv", "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"), "_found.cost",
                                  F.col("_parts.block").alias("blocks"), "_found.edits"), "conversation-edits")
    numbers = rows.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = whole.join(numbers, "conv").select(F.col("conv.id").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                                                F.upper(F.array_join("edits", "")).alias("audit"))
    return report, _apply(rows, whole).withColumnRenamed("id", conversation)


def _apply(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns: ``id``, ``place``, ``role``, ``text``."""
    own = edits.select("conv", F.explode(F.arrays_zip("blocks", "edits")).alias("e")).select("conv", F.col("e.blocks").alias("block"), "e.edits")
    said = rows.groupBy("conv", "block").agg(F.array_sort(F.collect_list(F.struct("at", "role", "text"))).alias("said"))

    def spoken(letter: Column, role: Column, text: Column) -> Column:
        name = F.when(letter == "K", role).when(letter.isin("I", "R"), "user").otherwise("assistant")
        return F.struct(name.alias("role"), text.alias("text"))

    def edited(step: Column, index: Column) -> Column:
        # A step is the inserted turns before a stored one, and what becomes of that one.
        old, letter = F.get("said", index), F.right(step, F.lit(1))
        inserted = F.transform(F.filter(F.split(step, ""), lambda c: c.isin("I", "i")), lambda c: spoken(c, F.lit(""), F.lit("")))
        return F.concat(inserted, F.when(letter.isin("K", "R", "r"), F.array(spoken(letter, old["role"], old["text"])))
                        .otherwise(F.array().cast("array<struct<role:string,text:string>>")))

    steps = F.regexp_extract_all("edits", F.lit("[Ii]*[KRrD]|[Ii]+"), F.lit(0))
    lines = said.join(own, ["conv", "block"]).select("conv", "block", F.posexplode(F.flatten(F.transform(steps, edited))).alias("i", "line"))
    return lines.select("conv.id", (F.shiftleft("block", BLOCK_BITS + 2) + F.col("i")).alias("place"), "line.role", "line.text")


def transcript_hashes(repaired: DataFrame, conversation: str = "conv_id", out: str = "transcript_sha256") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by newlines.

    A hash must read its text in order, so one task reads a conversation, but line by line: memory
    does not grow with its length.
    """
    rows = repaired.select(F.struct(F.col(conversation).alias("id")).alias("conv"), "place", F.concat_ws(":", "role", "text").cast("binary").alias("line"))
    kind = dict(repaired.dtypes)[conversation]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, state = None, None

        def result(conv: pa.Scalar) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv], type=conv.type).field("id"), pa.array([state.hexdigest()])], ["id", out])

        for batch in batches:
            done = []
            for conv, line in zip(batch["conv"], batch["line"]):
                if state is None or conv != known:
                    if state is not None:
                        done.append(result(known))
                    known, state = conv, hashlib.sha256(line.as_py())
                else:
                    state.update(b"\n" + line.as_py())
            yield from done
        if state is not None:
            yield result(known)

    ordered = rows.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line")
    return ordered.mapInArrow(run, f"id {kind}, {out} string").withColumnRenamed("id", conversation)
