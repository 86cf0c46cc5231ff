import random
import re
from hashlib import sha256
from itertools import product

from inmuebla.llm import conversation_repair
from inmuebla.llm.conversation_repair import Grammar

SCHEMA = "conv_id long, turn long, role string, text string, block int, place string"


def plain_repair(symbols):
    """Least (cost, edits) for a symbol string, by growing all edit strings turn by turn."""
    best = {("", ""): 0}  # (edits, output initials) -> cost
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    for symbol in symbols + "$":
        grown = {}
        for (edits, last), cost in best.items():
            for inserts in range(3):
                after = following[last]
                moves = [("D", last, 3)] if symbol != "$" else [("", last, 0)]
                if symbol not in "x$":
                    late = symbol.isupper()
                    moves.append(("R", after, 2 + late))
                    if symbol.lower() == after or symbol.lower() == "s" and last == "":
                        moves.append(("K", symbol.lower(), late))
                for letter, end, more in moves:
                    grown.setdefault(end, []).append((cost + more, edits + letter))
                edits, last, cost = edits + "I", after, cost + 2
        best = {}
        for end, found in grown.items():
            least = min(found)
            best[least[1], end] = least[0]
    return min((cost, edits) for (edits, end), cost in best.items() if end in ("", "a"))


def test_cheapest_edits_for_all_short_conversations():
    rules = [("1", "ua"), ("2", "Ux"), ("3", "11"), ("4", "as")]
    for grammar in (Grammar([]), Grammar(rules)):
        for size in range(1, 5):
            for symbols in map("".join, product("suaoxSU", repeat=size)):
                cost, edits = grammar.repair((symbols,))
                assert (cost, "".join(edits).upper()) == plain_repair(symbols), symbols
    rng = random.Random(1)
    for _ in range(300):
        blocks = tuple("".join(rng.choices("suaoxSUAO", (1, 5, 5, 1, 1, 1, 1, 1, 1), k=rng.randint(1, 9))) for _ in range(rng.randint(1, 4)))
        cost, edits = Grammar(rules).repair(blocks)
        assert (cost, "".join(edits).upper()) == plain_repair("".join(blocks)) and len(edits) == len(blocks)


def plain_report(turns):
    """What the operator promises for one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0, r or " ", x or (" " if x is None else "")) for t, r, x in turns),
                  key=lambda row: (*row[:3], sha256(f"{len(row[2].encode())}:{row[2]}{row[3]}".encode()).hexdigest()))
    seen, symbols, counts = set(), "", dict.fromkeys(["blank", "duplicate", "truncated"], 0)
    for _, _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
        seen.add((role, text))
        known = role[0] if role[:1] and role[0] in "sua" else "o"
        symbols += "x" if fault in ("blank", "duplicate") else known.upper() if fault else known
        if fault:
            counts[fault] += 1
    cost, audit = plain_repair(symbols)
    lines, at = [], 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else rows[at][2:]
        at += letter != "I"
        if letter in "IR":
            role = "assistant" if lines and lines[-1][0] == "u" else "user"
        if letter != "D":
            lines.append(f"{role}:{text}")
    numbers = [n for known, n, *_ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *counts.values(), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest()


def check(spark, conversations):
    rows = [(c, *turn, 5, "x") for c, turns in conversations.items() for turn in turns]
    random.Random(2).shuffle(rows)
    report, repaired = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA))
    hashes = {r.conv_id: r.transcript_sha256 for r in conversation_repair.transcript_hashes(repaired).collect()}
    found = {r.conv_id: (*r[1:], hashes.get(r.conv_id, sha256(b"").hexdigest())) for r in report.collect()}
    assert found == {c: plain_report(turns) for c, turns in conversations.items()}


def test_report_and_repaired_turns(spark):
    # The chat turns are made up for the test.
    rng, conversations = random.Random(3), {}
    texts = ["Yes.", "No!", "Why", "Tell me more?", "", " \n", None, "Well. ", "So it is…", "日本語。", "One\nline."]
    for c in range(150):
        size = rng.choice([1, 2, 5, 8])
        conversations[c] = [(rng.choice([i, i, i, None, 3]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""]),
                             rng.choice(texts) if rng.random() < 0.4 else f"Sentence {i}.") for i in range(size)]
    conversations[None] = [(0, "user", "Hello?"), (1, "assistant", "Hello.")]
    conversations[1000] = [(0, "user", "word " * 50_000 + "."), (1, "assistant", None)]
    check(spark, conversations)


def test_one_conversation_holds_most_turns(spark):
    rng = random.Random(4)
    long = [(i, rng.choice(["user", "assistant"]), rng.choice(["Same again.", f"Turn {i}."])) for i in range(3000)]
    check(spark, {1: long, **{c: [(0, "user", "Hi."), (1, "assistant", "Hi.")] for c in range(2, 200)}})


def test_no_turns(spark):
    report, repaired = conversation_repair.repair(spark.createDataFrame([], SCHEMA))
    assert (report.count(), repaired.count()) == (0, 0)
    assert conversation_repair.transcript_hashes(repaired).count() == 0
