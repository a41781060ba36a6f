"""Small test corpora. All words, texts and addresses are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.sources.scratch import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka lo mi tu ren so pa vin".split(),
    "bb": "zü ber oß ach ni gé dor el".split(),
}
# Names that operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = "row id node key mark range number label slot rank content digest stream lines features probability".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "one",
    "  two  words ",
    "tab\tand\x0bvertical\x0cfeeds\r\nand a\x00null, a\x1cseparator\x85and\xa0a hard space",
    "ÉCOLE école İstanbul ΟΔΟΣ ﬁn 世界 \U0001f9ff\U0001f600 ▁mark ▁▁ �",
    "it's <s> and </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b. <|ENDOFTEXT|> ~ x~y ~",
    "1234567890 3.14, e.g., etc... #*$%&|<>",
    "a" * 20_001,
    " " * 5_003 + "x" + " " * 77,
    "ab" * 3_000 + "=" * 1_001,
    "same line\n" * 40,
]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate text by sampling words from a fixed vocabulary with a Zipf distribution."""

    def word_for_rank(rank: int) -> str:
        return "".join(SYLLABLES[lang][int(digit)] for digit in f"{rank:o}")

    return " ".join(
        word_for_rank(int(20_000 ** rng.random())) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_small_df(spark, full_rows, DOCUMENT_SCHEMA).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case and very long texts, nulls in every column, a duplicate row and a duplicate ID."""
    rng = random.Random(1)
    rows = [
        (doc_id, text, "aa", "web")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 150_000)])
    ]
    duplicate = (100, generate_text(rng, 40), "aa", "web")
    return [
        *rows,
        duplicate,
        duplicate,
        (100, generate_text(rng, 40), None, "web"),
        (None, generate_text(rng, 40), "aa", None),
        (None,) * 4,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, plus one whose name needs quoting. Each holds its own name."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"])
    )


def sort_null_safe(rows: Iterable) -> list:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
