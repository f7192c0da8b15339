"""Test substring deduplication against a brute-force count of every window."""

from collections import Counter

import numpy as np
import pytest

from lockstep.llm.substring_dedup import (
    remove_repeated_passages,
    sliding_argmin,
    find_unique_spans,
)
from tests.llm.texts import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
)


def brute_force_substring_dedup(texts: list[str | None], window: int) -> dict:
    tokenized = [(text or "").encode().split() for text in texts]
    windows = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(passage for doc_windows in windows for passage in doc_windows)
    expected = {}
    for doc_id, words in enumerate(tokenized):
        removed = {
            i + k
            for i, passage in enumerate(windows[doc_id])
            if counts[passage] > 1
            for k in range(window)
        }
        expected[doc_id] = (
            len(words),
            len(removed),
            b" ".join(w for i, w in enumerate(words) if i not in removed).decode(),
        )
    return expected


@pytest.mark.parametrize("reach", [1, 2, 5, 24])
def test_sliding_argmin_returns_index_of_first_minimum(reach):
    values = np.random.default_rng(0).integers(0, 6, 100)
    assert sliding_argmin(values, reach).tolist() == [
        i + values[i : i + reach].argmin() for i in range(101 - reach)
    ]


@pytest.mark.parametrize(
    ("window", "sketch_width"), [(35, 1 << 20), (35, 4), (3, 1 << 20), (1, 64)]
)
def test_dedup_matches_brute_force_despite_sketch_collisions(
    spark, rng, window, sketch_width
):
    base = random_text(rng, 400)
    passage = random_text(rng, 60)
    exact = random_text(rng, 35)
    short = random_text(rng, 34)
    texts = [
        *(apply_random_edits(rng, base, n) for n in (0, 3, 8, 30)),
        *(
            f"{random_text(rng, 50)} {shared} {random_text(rng, 50)}"
            for shared in (exact, exact, short, short)
        ),
        f"{passage} {random_text(rng, 40)}\t{passage}",
        *("la " * 35, "lo " * 36, "ti ta " * 18, "tu to " * 19),
        *(short, short, None, "", " \n"),
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts), window, sketch_width
    )
    assert collect_by_id(
        deduped_df, "n_words", "n_removed", "text"
    ) == brute_force_substring_dedup(texts, window)


def test_sketch_identifies_nearly_all_unique_windows(spark, rng):
    documents_df = make_documents_df(
        spark, [random_text(rng, 534) for _ in range(200)]
    ).selectExpr("doc_id", "CAST(text AS binary) AS text")
    spans_df = find_unique_spans(documents_df, 35, 1 << 20).selectExpr(
        "explode(cleared) AS span"
    )
    assert spans_df.selectExpr("sum(span % 4294967296)").first()[0] > 0.98 * 200 * 500
