"""Personal data: fixed formats, and unseen identifiers found by the contexts they share.

Emails, IP addresses, card and phone numbers are matched by format. They then serve as seeds: each
identifier-like token, or run of such tokens, has lexical patterns. Most are the words around it
alone, so that trust passes from a seed to identifiers of any other form; two join its shape with one
neighbouring word. In a graph of patterns and tokens, Spark scores patterns by the confidence of the
tokens they hold and tokens by their patterns, round after round. What a highly confident pattern
holds counts as an identifier of the seeds' kind too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_64_intdigest

from inmuebla.session import write_through

KINDS = ("email", "ip", "card", "phone")

_LOCAL = r"[A-Za-z0-9._%+-]"
_MAIL = _LOCAL + r"++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# Starting only where a run starts keeps the search linear in very long runs.
NEXT_MAIL, FIRST_MAIL = re.compile(_MAIL), re.compile(f"(?<!{_LOCAL}){_MAIL}")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")

#: Longer runs of tokens with digits are tables of numbers; their tokens stand alone.
LONGEST_RUN = 40


def _mails(text: str) -> Iterator[tuple[int, int]]:
    at, found = 0, None
    while found := (found and NEXT_MAIL.match(text, at)) or FIRST_MAIL.search(text, at):
        yield found.span()
        at = found.end()


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_formats(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by kind and then by start."""
    found = [("email", *span) for span in _mails(text)] if "@" in text else []
    if any(d in text for d in "0123456789"):
        for m in ADDRESS.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def shape(token: str) -> str:
    """The form of a token: digit runs by length, letters as one sign; long mixtures by length only."""
    if len(token) >= 16 and re.fullmatch("[A-Za-z0-9]+", token) and re.search("[A-Za-z]", token):
        return f"mixed{len(token)}"
    return re.sub("[^\\W\\d]+", "a", re.sub("[0-9]+", lambda m: f"9{len(m[0])}.", token))[:60]


def _key(*parts: str) -> int:
    return xxh3_64_intdigest("\0".join(parts).encode()) - 2**63


def _contexts(before: list[str], after: list[str]) -> tuple[list[int], list[int]]:
    """Patterns of two neighbouring words, and of one; words with digits are no context."""
    before = [] if MARK.search("".join(before[-1:])) else [w for w in before if not MARK.search(w)]
    after = [] if MARK.search("".join(after[:1])) else [w for w in after if not MARK.search(w)]
    pairs = [("before", *before)] * (len(before) == 2) + [("after", *after)] * (len(after) == 2)
    if before and after:
        pairs.append(("around", before[-1], after[0]))
    return [_key("words", *p) for p in pairs], [_key("word", side, *w) for side, w in (("before", before[-1:]), ("after", after[:1])) if w]


def _tokens(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Spans of tokens with a digit or an at sign, and of runs of them; with the start of their run.

    ``taken`` spans, sorted, are left out.
    """
    def spans(run: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
        whole = len(run) > 1 and run[-1][1] - run[0][0] <= LONGEST_RUN
        for start, end in run + [(run[0][0], run[-1][1])] * whole:
            if end - start >= 6:
                yield start, end, run[0][0] if whole else start

    # Known spans without overlaps, so that one walk along both lists finds what is taken.
    known: list[list[int]] = []
    for start, end in taken:
        if known and start <= known[-1][1]:
            known[-1][1] = max(known[-1][1], end)
        else:
            known.append([start, end])
    at, run, last, next_known = 0, [], None, 0
    while mark := MARK.search(text, at):
        start = end = mark.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        at, left, right = end, start, end
        while start < end and not text[start].isalnum():
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        while next_known < len(known) and known[next_known][1] <= start:
            next_known += 1
        free = end > start and not (next_known < len(known) and known[next_known][0] < end)
        if run and not (free and left == last and text[left - 1] == " " and text[left:start] in ("", "(")):
            yield from spans(run)
            run = []
        if free:
            run.append((start, end))
            # Punctuation ends a run; a closing bracket, as after an area code, does not.
            last = right + 1 if text[end:right] in ("", ")") else None
    if run:
        yield from spans(run)


def candidates(text: str, seeds: list[tuple[str, int, int]]) -> list[dict]:
    """Seeds and other identifier-like spans, with their patterns.

    ``patterns`` are of two words, or of the shape and one word; ``weak`` ones are of one word only.
    """
    spans = [(start, end, start, kind) for kind, start, end in seeds]
    spans += [(*span, None) for span in _tokens(text, sorted((s, e) for _, s, e in seeds))]
    rows = []
    for start, end, run, kind in spans:
        form = shape(text[start:end])
        before = re.findall(r"\w+", text[max(0, start - 40):start].lower())[-2:]
        after = re.findall(r"\w+", text[end:end + 40].lower())[:2]
        pairs, weak = _contexts(before, after)
        rows.append({"start": start, "end": end, "run": run, "kind": kind, "token": _key(text[start:end]), "weak": weak,
                     "patterns": [_key("before", form, *before[-1:]), _key("after", form, *after[:1]), *pairs]})
    return rows


def _scan(id_type: pa.DataType):
    """One row per document: its spans of fixed formats, and the candidates."""
    span = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]
    base_type = pa.list_(pa.struct(span))
    more_type = pa.list_(pa.struct([*span, ("run", pa.int64()), ("token", pa.int64()), ("patterns", pa.list_(pa.int64())),
                                    ("weak", pa.list_(pa.int64()))]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, more = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                found = fixed_formats(text)
                base.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
                more.append(candidates(text, found))
            yield pa.RecordBatch.from_arrays([batch["id"].cast(id_type), pa.array(base, base_type), pa.array(more, more_type)],
                                             ["id", "base", "candidates"])

    return scan


def confident_patterns(tokens: DataFrame, rounds: int = 3, min_tokens: int = 5, min_score: float = 0.8) -> DataFrame:
    """Patterns that hold identifiers of one kind: ``pattern``, ``kind``, ``score``.

    ``tokens`` has ``token``, ``kind`` (null if unseen), ``patterns`` and ``weak`` patterns. A pattern
    counts from ``min_tokens`` distinct tokens on, so copies of one document add nothing. Weak ones
    need twice as many, and pass no trust on below ``min_score``.
    """
    every = [tokens.select("token", F.explode(c).alias("pattern"), F.lit(c == "weak").alias("weak")) for c in ("patterns", "weak")]
    edges = write_through(every[0].unionByName(every[1]).distinct(), "pattern-edges")
    sizes = (edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n"), F.first("weak").alias("weak"))
             .where(F.col("n") >= F.when(F.col("weak"), 2 * min_tokens).otherwise(min_tokens))
             .select("pattern", "n", F.when(F.col("weak"), min_score).otherwise(min_score / 2).alias("_least")))
    seeds = write_through(tokens.where("kind is not null").select("token", "kind", F.lit(1.0).alias("trust")).distinct(), "seeds")
    trusted = seeds
    for _ in range(rounds):
        scores = (edges.join(trusted, "token").groupBy("pattern", "kind").agg(F.sum("trust").alias("_sum")).join(sizes, "pattern")
                  .where(F.col("_sum") >= F.col("_least") * F.col("n")).select("pattern", "kind", (F.col("_sum") / F.col("n")).alias("score")))
        scores = write_through(scores, "pattern-scores")
        doubt = F.exp(F.sum(F.log(1 - F.least("score", F.lit(0.99)))))
        held = edges.join(scores, "pattern").groupBy("token", "kind").agg((1 - doubt).alias("trust"))
        trusted = write_through(held.join(seeds, ["token", "kind"], "left_anti").unionByName(seeds), "trusted-tokens")
    return scores.where(F.col("score") >= min_score)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: the id, ``base`` spans of fixed formats and ``found`` spans of shared contexts.

    Both are arrays of ``kind``, ``start``, ``end`` in code points, by kind in the order of ``KINDS``
    and then by start. Null and empty texts have none; repeated rows each get their row.
    """
    kind = docs.schema[id_col].dataType
    span = "start: long, end: long, kind: string"
    rows = write_through(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInArrow(
        _scan(to_arrow_type(kind)), f"id {kind.simpleString()}, base array<struct<{span}>>, "
        f"candidates array<struct<{span}, run: long, token: long, patterns: array<bigint>, weak: array<bigint>>>").withColumn("row", F.monotonically_increasing_id()), "identifiers")
    tokens = rows.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    good = confident_patterns(tokens, **options)
    unseen = tokens.where("kind is null").drop("kind").withColumn("pattern", F.explode(F.concat("patterns", "weak")))
    best = (unseen.join(good, "pattern").groupBy("row", "run", "start", "end").agg(F.max(F.struct("score", "kind")).alias("best"))
            .groupBy("row", "run").agg(F.collect_list(F.struct(F.col("best.kind").alias("kind"), "start", "end")).alias("spans"))
            .groupBy("row").agg(F.flatten(F.collect_list(_widest(F.col("spans")))).alias("found")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return rows.join(best, "row", "left").select(
        F.col("id").alias(id_col), F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("base"),
        in_order(F.coalesce("found", none)).alias("found"))


def _widest(spans):
    """The spans that lie in no wider one."""
    return F.filter(spans, lambda s: ~F.exists(spans, lambda o: (o["start"] <= s["start"]) & (o["end"] >= s["end"])
                                               & (o["end"] - o["start"] > s["end"] - s["start"])))


def in_order(spans):
    """Spans by kind in the order of ``KINDS``, then by start."""
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"]).alias("k"),
                                                  s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
