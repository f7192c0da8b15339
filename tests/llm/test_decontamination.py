"""Tests for SimHash fingerprints, the fingerprint index and benchmark contamination detection."""

import re

import numpy as np
import pytest

from lockstep.llm import decontamination, queries, simhash
from lockstep.llm.corpus import SCHEMAS, read_table
from lockstep.llm.decontamination import (
    WINDOW_SIZES,
    find_benchmark_passages,
    flag_contamination,
)
from tests.llm.texts import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
    random_words,
)

WINDOW_SCHEMA = "name long, step int, fingerprint long"


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMAS["benchmark"])


@pytest.mark.parametrize("sizes", [WINDOW_SIZES[1:], (3, 47)])
def test_fingerprint_is_bitwise_majority_of_window(spark, sizes):
    features = np.random.default_rng(0).integers(-(2**63), 2**63, 80)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    expected = [
        (
            start,
            size,
            np.packbits(bits[start : start + size].sum(axis=0) > size / 2).view(
                np.int64
            )[0],
        )
        for start in range(80)
        for size in sizes
        if start + size <= 80
    ]
    features_df = spark.createDataFrame(
        [(features.tolist(),), ([],)], "features array<long>"
    )
    assert (
        sorted(
            map(
                tuple,
                simhash.compute_window_fingerprints(features_df, sizes)
                .drop("step")
                .collect(),
            )
        )
        == expected
    )


def test_index_matches_every_fingerprint_within_hamming_radius(spark, rng):
    centre = rng.getrandbits(64)
    neighbours = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), 11)) for _ in range(2000)
    ]
    probes_df = spark.createDataFrame(
        [(name, 7, value - 2**63) for name, value in enumerate(neighbours)],
        WINDOW_SCHEMA,
    )
    index_df = simhash.generate_index_keys(
        spark.createDataFrame([(0, 7, centre - 2**63)], WINDOW_SCHEMA), 11
    )
    probe_keys_df = simhash.generate_probe_keys(probes_df, index_df, 8)
    assert (
        probe_keys_df.join(index_df, "key", "left_semi")
        .select("name")
        .distinct()
        .count()
        == 2000
    )


def test_finds_items_regardless_of_length_position_and_shard(spark, rng):
    items = [
        " ".join(f"{word}{n}" for word in random_words(rng, n))
        for n in (2, 5, 16, 23, 40, 64, 300, 1)
    ]
    insertions = [
        (item, before, after)
        for item in range(8)
        for before, after in ((0, 0), (0, 30), (211, 0), (17, 80))
    ]
    texts = [
        f"{random_text(rng, before)} {items[item].upper()}! {random_text(rng, after)}"
        for item, before, after in insertions
    ]
    clean_texts = [
        random_text(rng, 300),
        " ".join(reversed(items[4].split())),
        " ".join(items[6].split()[:150]),
        None,
        "",
    ]
    benchmark_df = make_benchmark_df(spark, [*items, items[2], None, "", "alone"])
    passages = find_benchmark_passages(
        make_documents_df(spark, texts + clean_texts), benchmark_df, index_rows=5000
    ).collect()
    assert {row.doc_id for row in passages} == set(range(len(texts)))
    assert {
        (row.doc_id, row.item_id, row.first_word)
        for row in passages
        if row.similarity == 1
    } == {(doc_id, item, before) for doc_id, (item, before, _) in enumerate(insertions)}


def test_flags_edited_copies_but_not_shared_preamble(spark, rng):
    preamble = random_words(rng, 50)
    items = [random_words(rng, 50) for _ in range(30)] + [
        preamble + random_words(rng, 8) for _ in range(10)
    ]
    edited_items = [
        [*item[:pos], "changed", *item[pos + 1 :]]
        for pos, item in enumerate(items[:30])
    ]
    texts = [
        " ".join([*random_words(rng, 9), *passage, *random_words(rng, 9)])
        for passage in [*edited_items, items[30], preamble]
    ]
    flags_df = flag_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, map(" ".join, items))
    )
    assert collect_by_id(flags_df, "contaminated", "item_id") == {
        i: (True, i) for i in range(31)
    } | {31: (False, None)}


def test_recall_is_at_least_90_percent_for_word_edits_and_inserted_passages(spark, rng):
    def get_shingles(text: str) -> set:
        return set(zip(*(text.split()[offset:] for offset in range(5))))

    items = [" ".join(random_words(rng, rng.randint(30, 150))) for _ in range(60)]
    copies = [
        (item, apply_random_edits(rng, item, rng.randint(1, 6))) for item in items * 15
    ]
    for item in items * 3:
        pos = rng.randrange(len(item.split()) // 3, 2 * len(item.split()) // 3)
        copies.append(
            (
                item,
                " ".join(
                    [*item.split()[:pos], *random_words(rng, 10), *item.split()[pos:]]
                ),
            )
        )
    texts = [
        f"{random_text(rng, rng.randint(0, 20))} {copy} {random_text(rng, 10)}"
        for _, copy in copies
    ]
    containment = [
        len(get_shingles(item) & get_shingles(text)) / len(get_shingles(item))
        for (item, _), text in zip(copies, texts)
    ]
    flags = collect_by_id(
        flag_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        ),
        "contaminated",
    )
    edit_flags = [
        flags[doc_id]
        for doc_id, score in enumerate(containment[:900])
        if 0.8 <= score < 1
    ]
    assert len(edit_flags) > 300 and sum(edit_flags) >= 0.9 * len(edit_flags)
    insertion_flags = [flags[doc_id] for doc_id in range(900, len(copies))]
    assert sum(insertion_flags) >= 0.9 * len(insertion_flags)
    assert not any(
        flags[doc_id] for doc_id, score in enumerate(containment) if score < 0.8
    )


def test_shared_preamble_does_not_inflate_candidate_count(spark, rng, monkeypatch):
    preamble = random_text(rng, 40)
    candidate_dfs = []
    find_candidates = decontamination._candidates
    monkeypatch.setattr(
        decontamination,
        "_candidates",
        lambda *args: candidate_dfs.append(find_candidates(*args)) or candidate_dfs[-1],
    )
    items = [f"{preamble} {n} {random_text(rng, 9)}" for n in range(200)]
    texts = [
        items[7],
        *(
            f"{random_text(rng, 20)} {preamble} {random_text(rng, 20)}"
            for _ in range(200)
        ),
    ]
    assert collect_by_id(
        find_benchmark_passages(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        ),
        "item_id",
    ) == {0: 7}
    assert candidate_dfs[0].count() < 50


def test_finds_items_without_spaces_and_breaks_ties_by_lowest_id(spark):
    # Synthetic questions in Chinese and Thai.
    chinese = "小明有三个苹果，他给了小红一个，请问他还剩下几个苹果？"
    thai = "แมวมีกี่ขา"
    texts = [
        chinese,
        f"前面的话{chinese}后面的话",
        f"x{thai}y",
        thai + chinese,
        chinese[:9],
    ]
    flags_df = flag_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, [chinese, thai])
    )
    assert collect_by_id(flags_df, "n_items", "item_id") == {
        0: (1, 0),
        1: (1, 0),
        2: (1, 1),
        3: (2, 0),
        4: (0, None),
    }


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contamination(
        make_documents_df(spark, ["some words"]), make_benchmark_df(spark, [])
    )
    assert [tuple(row) for row in flags_df.collect()] == [(0, False, 0, None, 0.0)]


def test_job_flags_documents_containing_benchmark_items(spark, small):
    def get_shingles(text: str) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(5))))

    items = [
        get_shingles(text)
        for text in collect_by_id(
            read_table(spark, small, "benchmark"), "text"
        ).values()
    ]
    doc_shingles = {
        doc_id: get_shingles(text)
        for doc_id, text in collect_by_id(
            read_table(spark, small, "documents"), "text"
        ).items()
    }
    containment = {
        doc_id: max(len(item & shingles) / len(item) for item in items)
        for doc_id, shingles in doc_shingles.items()
    }
    flagged_ids = {
        doc_id
        for doc_id, flag in collect_by_id(
            queries.decontamination(spark, small), "contaminated"
        ).items()
        if flag
    }
    assert (
        set()
        < {i for i in containment if containment[i] == 1}
        <= flagged_ids
        <= {i for i in containment if containment[i] >= 0.8}
    )
