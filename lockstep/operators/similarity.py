"""Approximate nearest neighbor search for highly correlated tickers, avoiding an all-pairs comparison.

Both searches bucket unit-length profiles so that similar ones are likely to collide, and compare only within
buckets. Buckets of any size are split into blocks that fit in a task. Candidate selection is approximate,
but every reported correlation is exact. `profiles` is read several times.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lockstep.functions.vectors import from_matrix, to_matrix
from lockstep.operators.partitioning import repartition_by_keys
from lockstep.sources.scratch import IterationStore, materialize

BLOCK_ROWS = 2048
_BLOCK_KEYS = ["bucket", "down", "across"]

# Average number of tickers per LSH bucket, and number of hyperplanes per signature.
_PATTERN_ROWS = 16
_SIGNATURE_BITS = 512

# Minimum target leaf size, maximum children per node, and number of trees in the first pass.
CELL_ROWS = 512
_FAN_OUT = 32
_INITIAL_TREES = 4
# A quantized profile (sketch) is an eighth of the full size, so a block holds eight times as many.
_SKETCH_BLOCK_ROWS = 8 * BLOCK_ROWS
_SCORE_BATCH_SIZE = 1 << 20

# Takes a block's correlation matrix and returns the row and column indices of the entries to keep.
ScoreSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _pair_bucket_blocks(queries: DataFrame, candidates: DataFrame, block_rows: int):
    """Cogroup each `bucket`'s queries and candidates in blocks of about `block_rows` rows per side."""
    tagged = queries.selectExpr("bucket", "true AS seeks").union(
        candidates.selectExpr("bucket", "false")
    )
    n_query_blocks = F.expr(f"ceil(count_if(seeks) / {block_rows}) AS n_down")
    n_candidate_blocks = F.expr(f"ceil(count_if(NOT seeks) / {block_rows}) AS n_across")
    block_counts = materialize(
        tagged.groupBy("bucket")
        .agg(n_query_blocks, n_candidate_blocks)
        .filter("n_down > 0 AND n_across > 0")
    )

    def group_by_block(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        replicated = df.join(block_counts, "bucket").selectExpr(
            *df.columns,
            f"pmod(xxhash64(ticker), n_{hash_axis}) AS {hash_axis}",
            f"explode(sequence(0, n_{replicate_axis} - 1)) AS {replicate_axis}",
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        return repartition_by_keys(
            replicated.toDF(*replicated.columns), *_BLOCK_KEYS
        ).groupBy(*_BLOCK_KEYS)

    return group_by_block(queries, "down", "across").cogroup(
        group_by_block(candidates, "across", "down")
    )


def compare_in_buckets(
    queries: DataFrame,
    candidates: DataFrame,
    selector: ScoreSelector,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Correlate each query `ticker` with every candidate `peer` in its `bucket`, keeping the pairs `selector` chooses.

    If a query has a `floor`, correlations below it are dropped.
    """

    def score_block(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by("ticker")
        right = right.sort_by("ticker")
        selected = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(left) and len(right):
            (left_vectors, left_inv_norms), right_operands = (
                _to_floats_with_inverse_norms(to_matrix(left["profile"])),
                _to_floats_with_inverse_norms(to_matrix(right["profile"])),
            )
            step = max(_SCORE_BATCH_SIZE // len(right), 1)
            for start in range(0, len(left), step):
                scores = _compute_cosine_similarity(
                    left_vectors[start : start + step],
                    left_inv_norms[start : start + step],
                    *right_operands,
                )
                rows, columns = selector(scores)
                selected.append((start + rows, columns, scores[rows, columns]))
        rows, columns, scores = map(np.concatenate, zip(*selected))
        if "floor" in left.column_names:
            meets_floor = ~(scores.round(12) < left["floor"].to_numpy()[rows])
            rows = rows[meets_floor]
            columns = columns[meets_floor]
            scores = scores[meets_floor]
        matches = (
            left["ticker"].take(rows),
            right["ticker"].take(columns),
            scores.round(12),
        )
        return pa.table(
            [left["bucket"].take(rows).cast("int64"), *matches],
            ["bucket", "ticker", "peer", "correlation"],
        )

    input_cols = "bucket", "ticker", "profile"
    blocks = _pair_bucket_blocks(
        queries.select(*input_cols, *{"floor"} & {*queries.columns}),
        candidates.select(*input_cols),
        block_rows,
    )
    return blocks.applyInArrow(
        score_block, "bucket long, ticker string, peer string, correlation double"
    )


def _to_floats_with_inverse_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as floats, with their inverse norms. Products of quantized profiles are exact in float32."""
    vectors = vectors.astype(np.result_type(vectors, np.float32))
    return vectors, 1 / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _compute_cosine_similarity(
    left: np.ndarray,
    left_inv_norms: np.ndarray,
    right: np.ndarray,
    right_inv_norms: np.ndarray,
) -> np.ndarray:
    scores = left @ right.swapaxes(-1, -2)
    scores *= left_inv_norms
    scores *= right_inv_norms.swapaxes(-1, -2)
    return scores


def find_near_duplicate_assets(
    profiles: DataFrame, threshold: float = 0.9, miss_rate: float = 0.001
) -> DataFrame:
    """Find pairs with correlation of at least `threshold`. Each is missed with probability at most about `miss_rate`.

    Uses random hyperplane locality-sensitive hashing (LSH; Charikar, 2002). A signature records which side of each
    hyperplane a profile lies on, and each band of sampled bits determines a bucket. Bands widen with the ticker count
    to keep buckets small, and more are added to maintain the miss rate. Only signatures are shuffled to the buckets.
    Each pair with similar signatures is then scored once.
    """
    # Expected fraction of differing bits for a pair exactly at the threshold, and its standard deviation.
    hamming_mean = math.acos(min(threshold, 0.999)) / math.pi
    hamming_std = math.sqrt(hamming_mean * (1 - hamming_mean) / _SIGNATURE_BITS)
    n_bits = max(1, math.ceil(math.log2(max(profiles.count(), 1) / _PATTERN_ROWS)))
    n_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-((1 - hamming_mean - hamming_std) ** n_bits))
    )
    band_indices = (
        np.random.default_rng(0)
        .random((n_bands, _SIGNATURE_BITS))
        .argsort(axis=1)[:, :n_bits]
    )

    def unpack_bits(signatures: pa.Array) -> np.ndarray:
        return np.unpackbits(to_matrix(signatures).view(np.uint8), axis=1)

    def hash_bands(bits: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [bits[:, indices] @ (1 << np.arange(n_bits)) for indices in band_indices]
        )

    @F.arrow_udf("array<long>")
    def compute_signature(profile: pa.Array) -> pa.Array:
        vectors = to_matrix(profile)
        planes = np.random.default_rng(1).standard_normal(
            (vectors.shape[1], _SIGNATURE_BITS)
        )
        return from_matrix(np.packbits(vectors @ planes > 0, axis=1).view(np.int64))

    @F.arrow_udf("array<long>")
    def assign_buckets(signatures: pa.Array) -> pa.Array:
        return from_matrix(
            hash_bands(unpack_bits(signatures)) * n_bands + np.arange(n_bands)
        )

    def find_candidate_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = columns = np.empty(0, int)
        if len(left) and len(right):
            left_bits = unpack_bits(left["signature"])
            right_bits = unpack_bits(right["signature"])
            similarity = (
                (left_bits - np.float32(0.5))
                @ (right_bits - np.float32(0.5)).T
                * 4
                / _SIGNATURE_BITS
            )
            rows, columns = np.nonzero(
                similarity >= 1 - 2 * (hamming_mean + 4 * hamming_std)
            )
            # Deduplicate by emitting a pair only for the first band in which it collides.
            for left_hashes, right_hashes in zip(
                hash_bands(left_bits).T[: left["bucket"][0].as_py() % n_bands],
                hash_bands(right_bits).T,
            ):
                no_collision = left_hashes[rows] != right_hashes[columns]
                rows = rows[no_collision]
                columns = columns[no_collision]
        pairs = pa.table(
            [left["ticker"].take(rows), right["ticker"].take(columns)],
            ["ticker_a", "ticker_b"],
        )
        return pairs.filter(pc.less(pairs["ticker_a"], pairs["ticker_b"]))

    ticker_signatures = materialize(
        profiles.select("ticker", compute_signature("profile").alias("signature"))
    )
    bucketed = ticker_signatures.withColumn(
        "bucket", F.explode(assign_buckets("signature"))
    )
    return (
        _pair_bucket_blocks(bucketed, bucketed, BLOCK_ROWS)
        .applyInArrow(find_candidate_pairs, "ticker_a string, ticker_b string")
        .join(profiles.selectExpr("ticker AS ticker_a", "profile AS a"), "ticker_a")
        .join(profiles.selectExpr("ticker AS ticker_b", "profile AS b"), "ticker_b")
        .selectExpr("ticker_a", "ticker_b", _build_exact_correlation_sql("a", "b"))
        .filter(F.col("correlation") >= threshold)
    )


def find_top_k_peers(
    profiles: DataFrame,
    k: int = 5,
    tolerance: float = 0.02,
    leaf_size: int | None = None,
) -> DataFrame:
    """Find each ticker's `k` most correlated peers, ranked by `peer_rank`.

    Random trees partition the tickers into leaves of about `leaf_size`, and each ticker is compared with its own leaf
    in every tree. From the second pass on, neighbors of neighbors are also compared (NN-Descent; Dong et al., 2011) and
    the tree count doubles. A ticker converges when the trees repeatedly return the same peers within `tolerance` of its
    k-th best, or when a full pass leaves its top 2k peers unchanged. It is then unlikely to have missed a better peer.

    Each tree adds a shuffle of all tickers, and with a fixed leaf size more tickers need more trees, so the default
    leaf size grows with the square root of the ticker count. The remaining queries fall back to a blocked brute-force
    search once that takes no more comparisons than a first pass. The search uses only quantized profiles (one byte per
    day), and each ticker's top 2k peers are then rescored with the full-precision profiles.
    """
    canonical_map, exact_profiles = _deduplicate_profiles(profiles)
    quantized = materialize(_quantize_profiles(exact_profiles))
    n_distinct = quantized.count()
    leaf_size = leaf_size or max(CELL_ROWS, math.isqrt(CELL_ROWS * n_distinct))
    effective_k = min(k, n_distinct - 1)
    queries = quantized.selectExpr("ticker", "NULL::double AS standing")
    iteration_store = IterationStore()
    tree_ids = range(_INITIAL_TREES)
    neighbors = quantized.selectExpr(
        "ticker", "ticker AS peer", "1D AS correlation", "0L AS n_meetings"
    ).limit(0)

    def merge_neighbors(matches: DataFrame, n_collisions: int) -> DataFrame:
        merged = (
            neighbors.union(
                matches.select("ticker", "peer", "correlation", F.lit(n_collisions))
            )
            .groupBy("ticker", "peer")
            .agg(
                F.max("correlation").alias("correlation"),
                F.sum("n_meetings").alias("n_meetings"),
            )
        )
        return iteration_store.store(
            _select_top_k_peers(merged, 4 * k).drop("peer_rank")
        )

    def compute_floors() -> DataFrame:
        """Return the minimum correlation needed to enter each ticker's neighbor list, or null if it is not yet full."""
        return neighbors.groupBy("ticker").agg(
            F.expr(f"IF(count(*) = {4 * k}, min(correlation), NULL) AS floor")
        )

    while effective_k > 0 and (n_queries := queries.count()):
        use_brute_force = n_queries <= _INITIAL_TREES * leaf_size
        single_bucket = quantized.selectExpr("ticker", "0L AS bucket")
        buckets = (
            materialize(single_bucket)
            if use_brute_force
            else _assign_tree_buckets(quantized, tree_ids, n_distinct, leaf_size)
        )
        bucketed_queries = buckets.join(
            quantized.join(queries, "ticker", "left_semi").join(
                compute_floors(), "ticker", "left"
            ),
            "ticker",
        )
        candidates = buckets.join(quantized, "ticker")
        neighbors = merge_neighbors(
            compare_in_buckets(
                bucketed_queries,
                candidates,
                _make_top_n_selector(2 * k + 1),
                _SKETCH_BLOCK_ROWS,
            ),
            1,
        )
        if use_brute_force:
            break
        for _ in range(2 if tree_ids.start else 0):
            neighbors = merge_neighbors(
                _compare_neighbors_of_neighbors(
                    neighbors,
                    queries,
                    quantized.join(compute_floors(), "ticker", "left"),
                    2 * k,
                ),
                0,
            )
        queries = materialize(
            _get_unconverged_queries(
                neighbors.join(queries, "ticker"), queries, effective_k, tolerance
            )
        )
        tree_ids = range(tree_ids.stop, 2 * tree_ids.stop)

    # Only the first k + 1 tickers in a group of duplicates can appear as peers, regardless of the group's size.
    ranked_duplicates = canonical_map.withColumn(
        "copy", F.row_number().over(Window.partitionBy("original").orderBy("ticker"))
    )
    top_peers = _select_top_k_peers(
        _rescore_candidates(_select_top_k_peers(neighbors, 2 * k), exact_profiles), k
    ).drop("peer_rank")
    canonical_pairs = quantized.selectExpr("ticker", "ticker", "1D").union(top_peers)
    expanded_pairs = (
        canonical_pairs.toDF("original", "peer_original", "correlation")
        .join(
            ranked_duplicates.filter(f"copy <= {k + 1}").toDF(
                "peer", "peer_original", "copy"
            ),
            "peer_original",
        )
        .join(canonical_map, "original")
    )
    return _select_top_k_peers(expanded_pairs, k).select(
        "ticker", "peer_rank", "peer", "correlation"
    )


def _deduplicate_profiles(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ticker's `original` (the first ticker with an identical profile) and the deduplicated profiles."""
    distinct_profiles = materialize(
        profiles.groupBy("profile").agg(F.min("ticker").alias("ticker"))
    )
    canonical_map = profiles.join(
        distinct_profiles.toDF("profile", "original"), "profile"
    )
    return materialize(canonical_map.select("ticker", "original")), distinct_profiles


def _quantize_profiles(profiles: DataFrame) -> DataFrame:
    """Quantize each profile to integers from -127 to 127."""
    return profiles.selectExpr(
        "*", "greatest(array_max(profile), -array_min(profile)) AS peak"
    ).selectExpr(
        "ticker",
        "transform(profile, value -> tinyint(rint(127 * value / peak))) AS profile",
    )


def _rescore_candidates(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the exact `correlation` for each candidate pair of `ticker` and `peer`."""
    aliased_profiles = (
        profiles.selectExpr(f"ticker AS {side}", f"profile AS of_{side}")
        for side in ("peer", "ticker")
    )
    joined = candidates.join(next(aliased_profiles), "peer").join(
        next(aliased_profiles), "ticker"
    )
    return joined.selectExpr(
        "ticker", "peer", _build_exact_correlation_sql("of_ticker", "of_peer")
    )


def _build_exact_correlation_sql(left_col: str, right_col: str) -> str:
    dot_product = f"aggregate(zip_with({left_col}, {right_col}, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    return f"round({dot_product}, 12) AS correlation"


def _assign_tree_buckets(
    profiles: DataFrame, tree_ids: range, n_profiles: int, leaf_size: int
) -> DataFrame:
    """Assign each ticker a leaf `bucket` per tree. Oversized nodes sample members as centers and split by the nearest."""
    nodes = profiles.selectExpr(
        "ticker", f"explode(sequence({tree_ids[0]}L, {tree_ids[-1]})) AS bucket"
    )
    iteration_store = IterationStore()
    for level in range(
        2 + math.ceil(math.log(max(n_profiles / leaf_size, 1), _FAN_OUT))
    ):
        oversized = materialize(
            nodes.groupBy("bucket").count().filter(f"count > {2 * leaf_size}")
        )
        if oversized.isEmpty():
            break
        members = nodes.join(oversized, "bucket").join(profiles, "ticker")
        n_centers_sql = f"least(count DIV {leaf_size} + 1, {_FAN_OUT})"
        centers = members.filter(
            f"pmod(xxhash64(ticker, bucket, {level}), count) < {n_centers_sql}"
        )
        assignments = nodes.join(
            compare_in_buckets(members, centers, _select_nearest),
            ["bucket", "ticker"],
            "left",
        )
        nodes = iteration_store.store(
            assignments.selectExpr("ticker", "xxhash64(bucket, peer) AS bucket")
        )
    return nodes


def _select_nearest(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select each row's highest-scoring column. Ties break randomly so clusters of near-identical profiles still split."""
    return np.arange(len(scores)), (
        scores + np.random.default_rng(0).random(scores.shape) * 1e-9
    ).argmax(axis=1)


def _make_top_n_selector(n: int) -> ScoreSelector:
    def select_top_n(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_selected = min(n, scores.shape[1])
        return (
            np.repeat(np.arange(len(scores)), n_selected),
            np.argpartition(-scores, n_selected - 1)[:, :n_selected].ravel(),
        )

    return select_top_n


def _select_top_k_peers(scored_pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    ranked = scored_pairs.filter("ticker != peer").withColumn(
        "peer_rank", F.row_number().over(rank_window)
    )
    return ranked.filter(f"peer_rank <= {k}")


def _compare_neighbors_of_neighbors(
    neighbors: DataFrame, queries: DataFrame, profiles: DataFrame, n: int
) -> DataFrame:
    """Return the top correlations in each neighborhood (top `n` forward and `n` reverse neighbors) containing a query."""
    forward_neighbors = _select_top_k_peers(neighbors, n).select(
        "ticker", "peer", "correlation"
    )
    reverse_neighbors = _select_top_k_peers(
        forward_neighbors.selectExpr("peer AS ticker", "ticker AS peer", "correlation"),
        n,
    )
    edges = forward_neighbors.select("ticker", "peer").union(
        reverse_neighbors.select("ticker", "peer")
    )
    memberships = materialize(edges.distinct().toDF("host", "ticker"))
    neighborhoods = (
        memberships.join(
            memberships.join(queries, "ticker").select("host").distinct(), "host"
        )
        .join(profiles, "ticker")
        .groupBy("host")
        .agg(
            F.expr("sort_array(collect_list(struct(ticker, profile, floor))) AS guests")
        )
    )

    def score_neighborhoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members in (batch["guests"] for batch in batches):
            sizes = members.value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                tickers, profile, floor = (
                    members.filter(sizes == size).flatten().flatten()
                )
                operands = _to_floats_with_inverse_norms(
                    to_matrix(profile).reshape(len(tickers) // size, size, -1)
                )
                scores = (
                    _compute_cosine_similarity(*operands, *operands)
                    .reshape(-1, size)
                    .astype(float)
                    .round(12)
                )
                rows, columns = _make_top_n_selector(n + 1)(scores)
                meets_floor = ~(
                    scores[rows, columns] < floor.to_numpy(zero_copy_only=False)[rows]
                )
                rows = rows[meets_floor]
                columns = columns[meets_floor]
                matches = (
                    tickers.take(rows),
                    tickers.take(rows - rows % size + columns),
                    scores[rows, columns],
                )
                yield pa.record_batch(list(matches), ["ticker", "peer", "correlation"])

    return neighborhoods.mapInArrow(
        score_neighborhoods, "ticker string, peer string, correlation double"
    )


def _get_unconverged_queries(
    neighbors: DataFrame, queries: DataFrame, k: int, tolerance: float
) -> DataFrame:
    """Return the queries that may still find better peers, with the sum of their top 2k correlations as `standing`."""
    kth_correlation = F.max(F.expr(f"IF(peer_rank = {k}, correlation, NULL)")).over(
        Window.partitionBy("ticker")
    )
    collisions_sql = f"sum(IF(correlation >= bar - {tolerance}, least(n_meetings, {_INITIAL_TREES}), 0))"
    top_sum_sql = f"sum(correlation) FILTER (WHERE peer_rank <= {2 * k})"
    converged_sql = f"{collisions_sql} >= {0.9 * _INITIAL_TREES * k} OR bar >= {1 - tolerance} OR abs({top_sum_sql} - max(standing)) < 1e-9"
    convergence = (
        _select_top_k_peers(neighbors, 4 * k)
        .withColumn("bar", kth_correlation)
        .groupBy("ticker", "bar")
        .agg(
            F.expr(f"{top_sum_sql} AS standing"),
            F.expr(f"bar IS NOT NULL AND ({converged_sql}) AS is_done"),
        )
    )
    return (
        queries.select("ticker")
        .join(convergence, "ticker", "left")
        .filter("is_done IS NOT TRUE")
        .select(queries.columns)
    )
