import random
import re
import time

from inmuebla.llm import personal_data
from tests.llm.rows import documents, odd_texts, prose

# All addresses and numbers here are made up for the test.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checks_out(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if checks_out(k, m[0])]


def test_fixed_formats_match_plain_patterns():
    rng = random.Random(14)
    pieces = ["a@b.co", "x_y@d.com", "@c.org", "1.2.3.4", "256.1.1.1", "0001.2.3.4", ".5.6.7", "4539 1488 0343 6467", "4539148803436467", "49927398716",
              "+1 (017) 555-7713", "+44", "+", " ", "-", ".", "é", "🙂", "_", "%", "\n", "12", "99999999999999999999"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 9)))
        assert personal_data.fixed_formats(text) == plain(text), text


def test_very_long_runs_take_linear_time():
    for text in ("a" * 2_000_000 + "@", "9" * 2_000_000, "+1" + " " * 2_000_000, "1." * 500_000, "@" * 200_000):
        personal_data.fixed_formats(text)


def test_shared_contexts_find_unseen_identifiers(spark):
    rng = random.Random(15)
    known = [f"{prose(rng, 20)} card 4539148803436{n} paid {prose(rng, 5)}" for n in range(100, 1000)]
    numbers = [f"{prose(rng, 20)} room 4539148803436{n} {prose(rng, 5)}" for n in range(100, 400)]
    valid = [t for t in known if plain(t)]
    unseen = [t for t in known if not plain(t)][:10]
    texts = valid + unseen + [t for t in numbers if not plain(t)]
    rows = {r.doc_id: r for r in personal_data.personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i].base] == plain(text)
        found = [(s.kind, text[s.start:s.end]) for s in rows[i].found]
        if len(valid) <= i < len(valid) + len(unseen):
            assert found == [("card", text.split(" card ")[1].split()[0])]
        else:
            assert not found


def test_contexts_find_identifiers_of_other_forms(spark):
    rng = random.Random(17)
    texts = [f"{prose(rng, 9)} call +1 (017) 555-{n} {prose(rng, 5)}" for n in range(1000, 1040)]
    texts += [f"{prose(rng, 9)} write to {prose(rng, 1)}{n}@example.com {prose(rng, 5)}" for n in range(40)]
    new = [("phone", "call", "555-123-4567"), ("phone", "call", "(555) 123-4568"), ("phone", "call", "555 123 4569"),
           ("email", "write to", "ACC-99/1734-X"), ("email", "write to", "user_7731")]
    others = [f"{prose(rng, 9)} room {n}-12-4567 {prose(rng, 5)}" for n in range(100, 140)]
    first = len(texts)
    texts += [f"{prose(rng, 9)} {words} {form} {prose(rng, 5)}" for _, words, form in new] + others
    rows = {r.doc_id: r for r in personal_data.personal_data(documents(spark, texts)).collect()}
    found = {i: [(s.kind, texts[i][s.start:s.end]) for s in r.found] for i, r in rows.items() if r.found}
    assert found == {first + i: [(kind, form.lstrip("("))] for i, (kind, _, form) in enumerate(new)}


def test_odd_rows(spark):
    texts = odd_texts(random.Random(16))
    rows = personal_data.personal_data(documents(spark, texts)).collect()
    assert len(rows) == len(texts) and not any(r.base or r.found for r in rows)
    assert personal_data.personal_data(documents(spark, [])).count() == 0


def test_many_known_spans_take_linear_time():
    def seconds(n):
        # Made-up addresses.
        text = " ".join(f"name{i}@mail{i}.test" for i in range(n))
        found = personal_data.fixed_formats(text)
        start = time.process_time()
        personal_data.candidates(text, found)
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 12 * seconds(10_000)
