"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import product

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "aa": ("ka", "ro", "mi", "tu", "ne", "sa", "lo", "pe"),
    "bb": ("sch", "üz", "wer", "ung", "bri", "öl", "zig", "ach"),
    "cc": ("да", "ло", "ви", "ст", "ен", "ку", "ры", "мо"),
}
VOCABULARY = {
    language: [
        "".join(parts)
        for length in (2, 3)
        for parts in product(syllables, repeat=length)
    ]
    for language, syllables in SYLLABLES.items()
}

# Names of the operators' intermediate and output columns, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = """carried document key size score kept words rate copy shard slot part place fingerprint digest label
language host rule verdict token_ids distance cohort id norm number Rejected a.b tick`ed""".split()


def generate_text(seed, num_words=80, language="aa"):
    """Generate sentences of seeded random words, with a few sentences per line."""
    rng = random.Random(f"{language} {seed}")
    words = rng.choices(VOCABULARY[language], k=num_words)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_edge_case_documents():
    """Return rows covering nulls in each column, empty and very long texts, duplicate texts and duplicate rows."""
    return [
        (9001, None, "aa", "web"),
        (9002, "", "aa", "web"),
        (9003, " \t\r\n\x0b\x0c", None, None),
        (9004, generate_text("no group"), None, None),
        (None, generate_text("no id"), "aa", "web"),
        (9005, generate_text("long", 60_000), "aa", "web"),
        (9006, "x" * 300_000, "aa", "books"),
        (9007, generate_text("twin"), "aa", "web"),
        (9008, generate_text("twin"), "aa", "books"),
        (9009, generate_text("repeated"), "aa", "web"),
        (9009, generate_text("repeated"), "aa", "web"),
        (-9010, "İ ß 🙂 é \x00 ${x} '\\ 123", "aa", "it's"),
    ]


def with_conflicting_columns(df):
    escaped_names = (name.replace("`", "``") for name in CONFLICTING_COLUMN_NAMES)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in escaped_names))


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``rows`` and add all the conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)
    )


def assert_passthrough_columns_unchanged(rows, *replaced_columns):
    """Assert that the conflicting columns are unchanged, except for those the operator overwrites with its output."""
    assert len({name.lower() for name in rows[0].asDict()}) == len(rows[0])
    for name in CONFLICTING_COLUMN_NAMES:
        if name.lower() in replaced_columns:
            assert all(row[name.lower()] != "mine" for row in rows), name
        else:
            assert all(row[name] == "mine" for row in rows), name


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_multiset(rows):
    return Counter(map(tuple, rows))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
