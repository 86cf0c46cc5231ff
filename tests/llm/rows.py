"""Small document tables that the tests build, with odd rows. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, item string, size int"

SYLLABLES = ["ba", "ne", "ro", "ti", "lu", "sha", "mo", "gri", "pe", "von", "dal", "ki"]


def prose(rng, words):
    """Invented words that look like prose."""
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))


def documents(spark, texts, sources=("a",)):
    """Texts as a documents table, with extra columns whose names clash with inner ones."""
    rows = [(i, t, "en", sources[i % len(sources)], None, 7, "x", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(rng):
    """Null, empty, blank, one word, repeated rows, non-ASCII text, control characters, a very long text."""
    once = prose(rng, 60)
    return [None, "", "  \n\t ", "word", once, once, once.upper(), "ñandú über straße   日本語 🙂 " * 5,
            "a\x1cb c\x0bd\x00e", "the " * 3000, prose(rng, 30_000), "!!! ??? ...", None]
