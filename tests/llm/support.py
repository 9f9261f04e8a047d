"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from orecart.session import create_local_df

DOCUMENTS = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "count size row place digest salt copies expected lot origin group key rank score found length _salt".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "two words",
    "Two\tWORDS ",
    "1234 5678 !!!",
    "nul\x00byte and\x1fcontrol",
    "naïve ÉCOLE Straße İstanbul ΟΔΟΣ J\u030c e\u0301",
    "漢字かな交じり文\u3000Привет, МИР! 🙂👍🏽",
    "no\u00a0break\u2003em\u2028line\x85next",
    "it's  they'll\n\n'quoted' don''t",
    "a<|endoftext|>b \n\n<|endoftext|>  <|startoftext|> <|endof",
]


def generate_text(seed, num_words, vocabulary=5000):
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS
    ).repartition(num_partitions)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df, *columns, key="doc_id"):
    """Collect ``columns`` into a dict indexed by ``key``, asserting that the keys are unique."""
    collected = df.select(key, *columns).collect()
    assert len({row[0] for row in collected}) == len(collected)
    return {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
