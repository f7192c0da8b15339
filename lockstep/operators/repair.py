"""Compute the nearest valid correlation matrix (positive semidefinite, unit diagonal) in the Frobenius norm.

The solution is the input matrix with its negative eigenvalues clipped to zero after a suitable diagonal shift
(Higham, 2002). Eigenvectors are computed by block Jacobi rotations for all matrices at once. They are stored in
strips (row blocks), and each iteration pairs up a matrix's strips on a round-robin schedule. Each task solves the
problem exactly in the subspace spanned by its pair, holding the other strips' diagonal contributions fixed.
"""

from functools import partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.matrix import MATRIX_KEYS
from lockstep.operators.pairs import PAIR_KEYS
from lockstep.operators.strips import (
    STRIP_CELLS,
    ConvergenceError,
    Rows,
    map_groups,
    build_matrix_index,
    to_strips,
    unpack_vectors,
)
from lockstep.sources.scratch import IterationStore, materialize

_MAX_BARZILAI_BORWEIN_STEPS = 200
_MAX_STEPS = 20_000
# `images` is the input matrix times `vectors`. `lift` holds the correction vectors: those with negative eigenvalues,
# scaled so that their outer products cancel that part of the matrix. `raised` is what those products add to the
# diagonal.
_STATE_SCHEMA = "n_assets long, n_strips long, strip long, vectors binary, images binary, lift binary, raised binary, error double"


def _solve_diagonal_shift(
    vectors: np.ndarray,
    images: np.ndarray,
    shift: np.ndarray,
    fixed_shift: np.ndarray,
    tolerance: float,
):
    """Solve for the shift that offsets all strips' diagonal corrections, and return it with the subspace eigenpairs.

    A step size of 1 always converges. Barzilai-Borwein (1988) steps are much faster but not guaranteed to converge,
    so they are tried first, with unit steps as the fallback.
    """
    projected = vectors @ images.T
    step = 0 * shift
    prev_residual = 0 * shift
    for iteration in range(_MAX_STEPS):
        eigvals, rotation = np.linalg.eigh(projected - (vectors * shift) @ vectors.T)
        residual = (
            fixed_shift
            - eigvals[eigvals < 0] @ (rotation.T[eigvals < 0] @ vectors) ** 2
            - shift
        )
        if np.abs(residual).max() <= tolerance:
            return shift, eigvals, rotation.T
        delta = prev_residual - residual
        step_size = (
            step @ delta / (delta @ delta)
            if iteration < _MAX_BARZILAI_BORWEIN_STEPS and delta.any()
            else 1
        )
        step = np.clip(step_size, 1, 1000) * residual
        prev_residual = residual
        shift = shift + step
    raise ConvergenceError(
        f"a diagonal is not within {tolerance} after {_MAX_STEPS} steps"
    )


def _rotate_strip_pair(pair: Rows, tolerance: float):
    pair = sorted(pair, key=lambda row: row.strip)
    n_assets = pair[0].n_assets
    images = [unpack_vectors(row.images, n_assets) for row in pair]
    if pair[0].vectors:
        vectors = [unpack_vectors(row.vectors, n_assets) for row in pair]
        prev_shift = np.frombuffer(pair[0].all_raised)
        pair_shift = sum(np.frombuffer(row.raised) for row in pair)
    else:
        vectors = [
            np.eye(len(block), n_assets, row.first) for row, block in zip(pair, images)
        ]
        prev_shift = pair_shift = np.zeros(n_assets)
    offsets = np.cumsum([0, *map(len, images)])
    vectors, images = np.vstack(vectors), np.vstack(images)
    shift, eigvals, rotation = _solve_diagonal_shift(
        vectors, images, prev_shift, prev_shift - pair_shift, tolerance / 10
    )
    vectors, images = rotation @ vectors, rotation @ images
    error = max(
        np.linalg.norm(images - vectors * (shift + eigvals[:, None])),
        np.abs(shift - prev_shift).max(),
    )
    for row, idx in zip(pair, map(slice, offsets, offsets[1:])):
        is_negative = eigvals[idx] < -tolerance / 10
        correction = (
            np.sqrt(-eigvals[idx][is_negative, None]) * vectors[idx][is_negative]
        )
        arrays = {
            "vectors": vectors[idx],
            "images": images[idx],
            "lift": correction,
            "raised": (correction**2).sum(axis=0),
        }
        metadata = {
            "n_assets": n_assets,
            "n_strips": row.n_strips,
            "strip": row.strip,
            "error": error,
        }
        yield metadata | {name: array.tobytes() for name, array in arrays.items()}


def _aggregate_strips(strips: Rows):
    shift, sq_error, n_strips = 0, 0, 0
    for strip in strips:
        shift = shift + np.frombuffer(strip.raised)
        sq_error = sq_error + strip.error**2
        n_strips = n_strips + 1
    yield {"all_raised": shift.tobytes(), "all_error": sq_error**0.5, "sweep": n_strips}


def _compute_psd_corrections(
    strips: DataFrame, tolerance: float, max_sweeps: int
) -> DataFrame:
    """Iterate until each matrix's eigenvectors and diagonal converge, then return its strips' corrections (`lift`)."""
    active = strips.selectExpr("*", "values AS images", "NULL::binary AS vectors").drop(
        "values"
    )
    state_store = IterationStore()
    totals_store = IterationStore()
    converged = []
    for iteration in count():
        # Round-robin pairing: the last slot is fixed while the others rotate. It is empty if the strip count is odd.
        last_slot = "(n_strips + n_strips % 2 - 1)"
        pair_id = f"least(strip, pmod({2 * iteration} - strip, {last_slot}))"
        paired = active.withColumn(
            "pair",
            F.expr(f"IF(strip = {last_slot}, {iteration} % {last_slot}, {pair_id})"),
        )
        state = state_store.store(
            map_groups(
                paired,
                ["pair"],
                partial(_rotate_strip_pair, tolerance=tolerance),
                _STATE_SCHEMA,
            )
        )
        schema = "all_raised binary, all_error double, sweep long"
        totals = totals_store.store(
            map_groups(
                state.select(*MATRIX_KEYS, "raised", "error"),
                [],
                _aggregate_strips,
                schema,
            )
        )
        unconverged = totals.filter(f"all_error > {tolerance}")
        n_matrices, n_unconverged, sweep_length = totals.selectExpr(
            "count(*)",
            f"count_if(all_error > {tolerance})",
            f"min(sweep) FILTER (WHERE all_error > {tolerance})",
        ).first()
        if n_unconverged < n_matrices or not n_matrices:
            converged.append(
                materialize(
                    state.select(*MATRIX_KEYS, "lift").join(
                        unconverged, MATRIX_KEYS, "left_anti"
                    )
                )
            )
        if not n_unconverged:
            return reduce(DataFrame.union, converged).filter("length(lift) > 0")
        if iteration >= max_sweeps * sweep_length:
            raise ConvergenceError(
                f"{n_unconverged} matrices are not within {tolerance} after {max_sweeps} sweeps"
            )
        active = state.drop("lift").join(unconverged, MATRIX_KEYS)


def _apply_psd_corrections(rows: Rows):
    """Yield a strip's lower-triangle cells before and after adding the outer products of all correction vectors."""
    original, delta = None, 0
    for row in rows:
        if row.values:
            original = unpack_vectors(row.values, row.n_assets)
        else:
            correction = unpack_vectors(row.lift, row.n_assets)
            delta = (
                delta + correction[:, row.first : row.first + row.height].T @ correction
            )
    i, j = np.tril_indices(len(original), row.first, row.n_assets)
    yield {
        "i": i + row.first,
        "j": j,
        "given": original[i, j],
        "lifted": (original + delta)[i, j],
    }


def compute_nearest_correlation_matrix(
    cells: DataFrame,
    tolerance: float = 2e-7,
    strip_cells: int = STRIP_CELLS,
    max_sweeps: int = 1000,
) -> DataFrame:
    """Return every cell of each matrix with its `repaired` value from the nearest valid correlation matrix."""
    matrix_index = build_matrix_index(cells, strip_cells)
    strips = to_strips(cells, matrix_index)
    sized_strips = strips.selectExpr(
        *MATRIX_KEYS,
        "n_assets",
        "first",
        "length(values) DIV (8 * n_assets) AS height",
        "values",
    )
    corrections = sized_strips.drop("values").join(
        _compute_psd_corrections(strips, tolerance, max_sweeps), MATRIX_KEYS
    )
    schema = "i array<long>, j array<long>, given array<double>, lifted array<double>"
    symmetrize_sql = (
        "inline(array_distinct(array(struct(i, j), struct(j AS i, i AS j))))"
    )
    return (
        map_groups(
            sized_strips.unionByName(corrections, allowMissingColumns=True),
            ["first"],
            _apply_psd_corrections,
            schema,
        )
        .selectExpr(*MATRIX_KEYS, "inline(arrays_zip(i, j, given, lifted))")
        .selectExpr(
            *MATRIX_KEYS,
            "given AS correlation",
            "IF(i = j, 1, lifted) AS repaired",
            symmetrize_sql,
        )
        .join(
            matrix_index.selectExpr(*MATRIX_KEYS, "place AS i", "ticker AS ticker_a"),
            [*MATRIX_KEYS, "i"],
        )
        .join(
            matrix_index.selectExpr(*MATRIX_KEYS, "place AS j", "ticker AS ticker_b"),
            [*MATRIX_KEYS, "j"],
        )
        .select(*MATRIX_KEYS, *PAIR_KEYS, "correlation", "repaired")
    )
