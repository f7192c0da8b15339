"""Tests for the license scan against a brute-force comparison of every block with every notice."""

import re
from itertools import pairwise

from lockstep.llm import queries
from lockstep.llm.corpus import read_table
from lockstep.llm.license_notices import NOTICES, PHRASES
from lockstep.llm.licenses import WORD_PATTERN, find_matching_blocks, scan_licenses
from tests.llm.texts import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
)

BASE_COLUMNS = "n_words", "n_base", "first_word", "last_word", "base_labels"


def words_of(text: str | None) -> list[str]:
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def summarize_license_matches(text: str | None) -> tuple:
    words = words_of(text)
    phrases = [(label, words_of(phrase)) for label, phrase in PHRASES]
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_containment_join_matches_brute_force(spark, rng):
    texts = [
        f"{random_text(rng, rng.randint(0, 70))} {apply_random_edits(rng, notice_text, rng.randint(0, 4))}\n{random_text(rng, rng.randint(0, 9))}"
        for _, notice_text in NOTICES * 5
    ]
    stride = max(len(words_of(notice_text)) for _, notice_text in NOTICES)
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(0, len(words), stride):
            block_bigrams = set(pairwise(words[start : start + 2 * stride + 1]))
            for notice_id, (label, notice_text) in enumerate(NOTICES):
                notice_bigrams = set(pairwise(words_of(notice_text)))
                if 10 * len(notice_bigrams & block_bigrams) >= 7 * len(notice_bigrams):
                    expected.append(
                        (
                            doc_id,
                            start,
                            notice_id,
                            label,
                            len(notice_bigrams & block_bigrams) / len(notice_bigrams),
                        )
                    )
    assert len({score for *_, score in expected}) > 5
    assert (
        sorted(
            map(
                tuple,
                find_matching_blocks(
                    make_documents_df(spark, texts), threshold=0.7
                ).collect(),
            )
        )
        == expected
    )


def test_license_names_are_counted_per_occurrence_and_notices_add_labels(spark):
    texts = [
        "MIT-License, mit\nlicense; the GNU Lesser General Public License",
        "Licensed under CC BY-NC 4.0.",
        "admit license, MİT license, mit\u00a0license, mit licensed, general public",
        None,
        "?!",
    ]
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, texts)), *BASE_COLUMNS, "labels", "score"
    )
    assert actual[0] == (10, 3, 0, 7, "gpl,mit", "gpl,lgpl,mit", 1.0)
    assert actual[1] == (7, 0, None, None, "", "cc-by-nc", 1.0)
    assert actual[2] == (9, 0, None, None, "", "", 0.0)
    assert actual[3] == actual[4] == (0, 0, None, None, "", "", 0.0)


def test_job_counts_every_license_mention(spark, small):
    texts = collect_by_id(read_table(spark, small, "documents"), "text")
    assert collect_by_id(queries.license_scan(spark, small), *BASE_COLUMNS) == {
        i: summarize_license_matches(text) for i, text in texts.items()
    }
