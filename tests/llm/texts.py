"""Helpers for building small test corpora from synthetic words."""

import random

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba", "ke", "li", "mo", "nu", "ré", "sto", "thi", "ver", "zü"


def random_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def random_text(rng: random.Random, n_words: int) -> str:
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    return "".join(
        word + rng.choice(separators) for word in random_words(rng, n_words)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    rows = [
        (doc_id, text, "en", f"site{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    ).coalesce(3)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.collect()
    values_by_id = {
        row[0]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
