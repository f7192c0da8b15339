"""Tests for suffix-tree periodic run detection against a brute-force reference. All texts are synthetic."""

from hashlib import sha256
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lockstep.llm.periodic_runs import collapse_periodic_runs, find_document_runs
from lockstep.llm.queries import report_periodic_runs
from lockstep.llm.suffix_tree import SuffixTree
from tests.llm.texts import collect_by_id, make_documents_df, random_words


def brute_force_periodic_runs(
    words: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run, keeping the smallest period when several match the same span."""
    symbols = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def fibonacci_words(n: int) -> list[str]:
    previous, current = ["b"], ["a"]
    while len(current) < n:
        previous, current = current, current + previous
    return current[:n]


@given(st.lists(st.integers(0, 2), min_size=3, max_size=60))
def test_suffix_tree_sorts_suffixes_and_computes_longest_common_prefixes(symbols):
    text = [*symbols, 3]
    tree = SuffixTree(text)
    pairs = list(combinations(range(len(text)), 2))
    assert np.argsort(tree.order).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected = [len(commonprefix([text[i:], text[j:]])) for i, j in pairs]
    assert tree.common_length(*np.array(pairs).T).tolist() == expected


def test_runs_match_brute_force_for_all_short_binary_sequences():
    texts = [list(text) for n in range(12) for text in product([b"a", b"b"], repeat=n)]
    assert find_document_runs(texts, 0, 2) == [
        brute_force_periodic_runs(text, 0, 2) for text in texts
    ]


@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 12)),
        max_size=8,
    ),
    st.integers(1, 4),
)
def test_finds_nested_runs(patterns, n_copies):
    text = [
        letter.encode() for pattern, n in patterns for letter in pattern * n
    ] * n_copies
    assert (
        find_document_runs([text, text], 24, 3) == [brute_force_periodic_runs(text)] * 2
    )


def test_collapse_keeps_only_first_period_of_each_run(spark, rng):
    texts = [
        fibonacci_words(3000),
        ["a"] * 23,
        ["a"] * 24,
        random_words(rng, 9) * 3,
        (random_words(rng, 9) * 3)[1:],
        ["a", "A"] * 12,
    ]
    texts += [
        sum(
            (
                random_words(rng, rng.randint(1, 30)) * rng.randint(1, 9)
                for _ in range(6)
            ),
            [],
        )
        for _ in range(40)
    ]
    raw_texts = [
        "\n".join(word + rng.choice(["", " ", "\t\x0b", "\x0c\r"]) for word in text)
        for text in texts
    ]
    collapsed = collect_by_id(
        collapse_periodic_runs(make_documents_df(spark, raw_texts)),
        "n_words",
        "runs",
        "text",
    )
    for doc_id, text in enumerate(texts):
        runs = brute_force_periodic_runs(text)
        assert collapsed[doc_id] == (len(text), runs, remove_runs(text, runs))


@pytest.mark.parametrize("period", [1, 2, 60_000])
def test_very_long_run_is_detected_as_single_run(period):
    text = [b"%d" % (pos % period) for pos in range(200_000)]
    assert find_document_runs([[b"x", *text, b"y"]], 24, 3) == [[(1, 200_000, period)]]


def test_report_selects_earliest_run_with_most_repeats(spark):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    texts = ["a b c " * 9 + "d e " * 25 + "f " * 25, "a a b c " * 8 + "a a", None]
    report_df = report_periodic_runs(make_documents_df(spark, texts))
    assert collect_by_id(report_df, *report_df.columns[1:]) == {
        0: (
            3,
            27,
            50,
            2,
            25_000,
            hash_text("0,27,3\n27,50,2\n77,25,1\n"),
            hash_text("a b c d e f"),
        ),
        1: (1, 0, 25, 3, 8_333, hash_text("0,25,3\n"), hash_text("a a b c")),
        2: (0, None, None, None, None, hash_text(""), hash_text("")),
    }
