"""Helpers for generating text in synthetic languages and building document DataFrames."""

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka lo mi tu ra ne so pa li vo du se".split(),
    "bb": "sch ber ung ich ein zu wer acht öl ßen tz pf".split(),
    "cc": "да не ко ми ту ра ло жи бе ша во цы".split(),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    """row identity size lot bucket origin position positions target weight score
    lang_pred fingerprint count words terms matches start stop shard offset ids rank query host
    paths path content payload_digest vector answer_found it found n""".split()
)

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def random_words(rng, n_words, lang="aa"):
    """Sample words from a vocabulary in which short words are frequent and long words are rare."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng, n_words, lang="aa"):
    return " ".join(random_words(rng, n_words, lang))


def with_conflicting_columns(df):
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(names, F.lit("extra")))


def make_documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text, lang, source)`` rows; lang and source are optional."""
    records = [dict(zip(SCHEMA.names, row, strict=False)) for row in rows]
    table = pa.Table.from_pylist(records, SCHEMA)
    return with_conflicting_columns(spark.createDataFrame(table))


def edge_case_rows(rng):
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows and ids."""
    duplicate_row = (9006, random_text(rng, 70), "aa", "web")
    return [
        (9000, None, "aa", "web"),
        (9001, "", None, None),
        (9002, " \t\r\n\x0b\x0c", "aa", "web"),
        (9003, "12 + 34 = 46 ...", None, "web"),
        (9004, random_text(rng, 60_000), "aa", "long"),
        (9005, "lo" * 20_000, "aa", None),
        duplicate_row,
        duplicate_row,
        (9007, random_text(rng, 60), "aa", "web"),
        (9007, random_text(rng, 60), "aa", "web"),
        (9008, "ÉCOLE\xa0Ünï é İi 漢字 🙂 it's <|endoftext|>\0", None, "web"),
        (None, random_text(rng, 60), "aa", "web"),
        (None, None, None, None),
    ]


def sort_tuples(rows):
    """Sort tuples as ``tests.support.tuples`` does."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
