"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from skyledger.llm.tables import CORPUS_SCHEMAS

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne su ta ri po an el or un és ße".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "one  TWO",
    "ÉCOLE école İstanbul ΟΔΟΣ",
    "no\u00a0break em\u2003space next\x85line unit\x1fseparator",
    "nul\x00byte 😀 \U0010ffff 漢字かな e\u0301",
    "again " * 300,
]

# Column names that the operators also use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key content size count score shard slot position rows_before copies origin mix_key rate "
    "block ticket owner scores host shape weight part goes _key _slice _piece dotted.name"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def generate_text(seed, num_words=120):
    """Generate sentences of synthetic words, with short words recurring far more than long ones."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [words[start : start + 9] for start in range(0, num_words, 9)]
    return " ".join(f"{' '.join(sentence).capitalize()}." for sentence in sentences)


def apply_random_edits(text, seed, num_edits):
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def junk(seed):
    """Generate low-quality text, corrupted in one of four ways depending on the seed."""
    words = generate_text(seed).split()
    corrupted_texts = [
        " ".join(f"{word}$#$" for word in words),
        " ".join(f"{word.upper()}!?" for word in words),
        " >> ".join(words),
        " ".join(words[:4] * 30),
    ]
    return corrupted_texts[seed % len(corrupted_texts)]


def documents(spark, texts, sources=None):
    """Create a ``documents`` DataFrame with sequential IDs starting at 0."""
    sources = sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    return create_corpus_df(spark, "documents", rows)


def create_corpus_df(spark, table_name, rows):
    return spark.createDataFrame(rows, CORPUS_SCHEMAS[table_name])


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_preserves_conflicting_columns(result, replaced=()):
    row = result.first().asDict()
    assert len(result.columns) == len(set(result.columns))
    assert {name for name in CONFLICTING_COLUMN_NAMES if row[name] != "mine"} == set(
        replaced
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
