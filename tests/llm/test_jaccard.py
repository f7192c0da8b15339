"""Tests for the Jaccard similarity join and connected components against a brute-force reference."""

from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from lockstep.llm import jaccard
from lockstep.llm.components import connected_components
from lockstep.llm.parity import ParityScheme
from tests.llm.texts import (
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    random_text,
)


def shingle_set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(shingle_sets: list[frozenset], threshold: float) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.fixture
def texts(rng) -> list[str | None]:
    """Generate near-duplicates of varying length, texts with a shared passage, exact duplicates and edge cases."""
    corpus, passage = [], random_text(rng, 40)
    for length in (4, 9, 14, 22, 40, 60, 93, 140, 600):
        variants = [random_text(rng, length)]
        for _ in range(24):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(1, 1 + length // 40)
                )
            )
        corpus += variants
    corpus += [f"{passage} {random_text(rng, rng.randint(1, 25))}" for _ in range(50)]
    corpus += [
        None,
        "",
        " ",
        "One",
        "one",
        "É",
        "é",
        "one two",
        "one  TWO",
        "la " * 9,
        "la " * 30,
        corpus[100],
        corpus[100],
    ]
    rng.shuffle(corpus)
    return corpus


def test_sketch_hamming_distance_is_bounded_by_symmetric_difference(rng):
    scheme = ParityScheme(3, 0.8)
    base_text = random_text(rng, 300)
    for n_edits in range(40):
        pair = base_text.encode(), apply_random_edits(rng, base_text, n_edits).encode()
        left, right = (scheme.sketch(scheme.hashes(text), 303) for text in pair)
        assert np.bitwise_count(left ^ right).sum() <= len(
            scheme.shingles(pair[0]) ^ scheme.shingles(pair[1])
        )


@pytest.mark.parametrize(
    ("width", "threshold", "part_bytes"),
    [(3, 0.9, 4000), (5, 0.8, 1 << 20), (1, 0.5, 9000)],
)
def test_components_match_brute_force(spark, texts, width, threshold, part_bytes):
    shingle_sets = [shingle_set(text, width) for text in texts]
    expected = find_connected_components(
        range(len(texts)), all_links(shingle_sets, threshold)
    )
    result_df = jaccard.find_near_duplicates(
        make_documents_df(spark, texts), width, threshold, part_bytes
    )
    assert collect_by_id(result_df, "n_shingles", "component_id") == {
        i: (len(shingle_sets[i]), expected[i]) for i in expected
    }


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, texts):
    shingle_sets = [shingle_set(text, 3) for text in texts]
    representatives = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs_df, members_df = jaccard.find_similar_pairs(
        make_documents_df(spark, texts), 3, 0.8, part_bytes=5000
    )
    assert collect_by_id(members_df, "representative") == dict(
        enumerate(representatives)
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in all_links(shingle_sets, 0.8)
        if (representatives[i], representatives[j]) == (i, j)
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(n + 2))
        for prefix, n in [("a", 90), ("a", 100), ("b", 89), ("b", 100)]
    ]
    assert collect_by_id(
        jaccard.find_near_duplicates(make_documents_df(spark, texts), 3, 0.9),
        "component_id",
    ) == {0: 0, 1: 0, 2: 2, 3: 3}


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(
    spark, rng, monkeypatch
):
    base_text = random_text(rng, 200)
    tile_dfs = []
    build_tiles = jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: tile_dfs.append(build_tiles(*args)) or tile_dfs[-1],
    )
    docs_df = make_documents_df(
        spark, [apply_random_edits(rng, base_text, 2) for _ in range(3000)]
    )
    assert set(
        collect_by_id(
            jaccard.find_near_duplicates(docs_df, part_bytes=20_000), "component_id"
        ).values()
    ) == {0}
    assert tile_dfs[0].count() < 3 * 3000


@pytest.mark.parametrize("n_older", [2, 1000])
def test_avoids_pairwise_comparison_when_older_version_with_lower_ids_shares_blocks(
    spark, rng, monkeypatch, n_older
):
    page = random_text(rng, 500).split()
    tile_dfs = []
    build_tiles = jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: tile_dfs.append(build_tiles(*args)) or tile_dfs[-1],
    )
    older_page = [
        "formerly" if pos % 45 == 20 else word for pos, word in enumerate(page)
    ]
    versions = [older_page] * n_older + [page] * 1000
    docs_df = make_documents_df(
        spark,
        [
            f"{apply_random_edits(rng, ' '.join(version), 1)} {n}"
            for n, version in enumerate(versions)
        ],
    )
    actual = collect_by_id(
        jaccard.find_near_duplicates(docs_df, 3, 0.9, part_bytes=100_000),
        "component_id",
    )
    assert actual == {
        doc_id: 0 if doc_id < n_older else n_older for doc_id in range(len(versions))
    }
    assert tile_dfs[0].count() < 3 * len(versions)


def test_loosely_similar_documents_are_not_replicated_per_candidate_group(
    spark, rng, monkeypatch
):
    base_text = random_text(rng, 150)
    tile_dfs = []
    build_tiles = jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: tile_dfs.append(build_tiles(*args)) or tile_dfs[-1],
    )
    variants = [
        apply_random_edits(rng, base_text, rng.randint(3, 9)) for _ in range(600)
    ]
    expected = find_connected_components(
        range(len(variants)),
        all_links([shingle_set(text, 5) for text in variants], 0.8),
    )
    assert (
        collect_by_id(
            jaccard.find_near_duplicates(make_documents_df(spark, variants)),
            "component_id",
        )
        == expected
    )
    assert tile_dfs[0].count() < 3 * len(variants)


def test_connected_components_merges_long_chains_and_stars_across_tasks(spark, rng):
    nodes = rng.sample(range(-1000, 1000), 260)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[61:200]),
        *zip(nodes[200:230], nodes[230:]),
    ]
    rng.shuffle(edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=60
    )
    assert collect_by_id(result_df, "component") == {
        n: root
        for n, root in find_connected_components(nodes, edges).items()
        if n != root
    }
