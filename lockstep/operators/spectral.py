"""Compute the dominant eigenvalue of correlation matrices using restarted block Lanczos iteration.

All matrices are iterated together. In each iteration, every strip is multiplied by its matrix's few trial vectors. The
products, a fixed number of values per asset, are then grouped by matrix and used to derive the next trial vectors.
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.matrix import MATRIX_KEYS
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

_N_TRIAL_VECTORS = 16
_N_RETAINED_VECTORS = 48
_STATE_SCHEMA = (
    "n_assets long, top_eigenvalue double, basis binary, images binary, trials binary"
)


def _get_trial_vectors(row) -> np.ndarray:
    """Return the next orthonormal trial vectors. Matrices of the same size start from the same vectors."""
    if row.trials:
        return unpack_vectors(row.trials, row.n_assets)
    return np.linalg.qr(
        np.random.default_rng(0).standard_normal((row.n_assets, _N_TRIAL_VECTORS))
    )[0].T


def _multiply_strips(strips: Rows):
    for strip in strips:
        product = (
            unpack_vectors(strip.values, strip.n_assets) @ _get_trial_vectors(strip).T
        )
        yield {
            "n_assets": strip.n_assets,
            "first": strip.first,
            "product": product.tobytes(),
        }


def _refine_subspace(rows: Rows, tolerance: float):
    """Run a Rayleigh-Ritz step on the current subspace. If not converged, derive new trial vectors from the residuals."""
    rows = sorted(rows, key=lambda row: -1 if row.first is None else row.first)
    state, n_assets = rows[0], rows[0].n_assets
    products = (
        np.frombuffer(b"".join(row.product or b"" for row in rows))
        .reshape(n_assets, -1)
        .T
    )
    basis = np.vstack(
        [unpack_vectors(state.basis or b"", n_assets), _get_trial_vectors(state)]
    )
    images = np.vstack([unpack_vectors(state.images or b"", n_assets), products])
    eigenvalues, rotation = np.linalg.eigh(basis @ images.T)
    eigenvalues = eigenvalues[::-1][:_N_RETAINED_VECTORS]
    rotation = rotation.T[::-1][:_N_RETAINED_VECTORS]
    basis = rotation @ basis
    images = rotation @ images
    residuals = (images - eigenvalues[:, None] * basis)[:_N_TRIAL_VECTORS]
    if np.linalg.norm(residuals[0]) <= tolerance * abs(eigenvalues[0]):
        yield {"n_assets": n_assets, "top_eigenvalue": eigenvalues[0]}
    else:
        trial_vectors = np.linalg.qr(np.vstack([basis, residuals]).T)[0].T[len(basis) :]
        yield {
            "n_assets": n_assets,
            "basis": basis.tobytes(),
            "images": images.tobytes(),
            "trials": trial_vectors.tobytes(),
        }


def compute_market_mode_share(
    cells: DataFrame,
    tolerance: float = 1e-5,
    strip_cells: int = STRIP_CELLS,
    max_iterations: int = 500,
) -> DataFrame:
    """Compute each matrix's largest eigenvalue, to within the relative `tolerance`, and its share of total variance."""
    strips = to_strips(cells, build_matrix_index(cells, strip_cells))
    null_state_cols = [
        f"NULL::binary AS {name}" for name in ("basis", "images", "trials")
    ]
    unconverged = strips.selectExpr(*MATRIX_KEYS, "n_assets", *null_state_cols).filter(
        "first = 0"
    )
    iteration_store, converged = IterationStore(), []
    for _ in range(max_iterations):
        active_strips = strips.join(
            unconverged.select(*MATRIX_KEYS, "trials"), MATRIX_KEYS
        )
        products = map_groups(
            active_strips,
            ["strip"],
            _multiply_strips,
            "n_assets long, first long, product binary",
        )
        products_with_state = products.unionByName(
            unconverged, allowMissingColumns=True
        )
        state = iteration_store.store(
            map_groups(
                products_with_state,
                [],
                partial(_refine_subspace, tolerance=tolerance),
                _STATE_SCHEMA,
            )
        )
        converged.append(
            materialize(
                state.select(*MATRIX_KEYS, "n_assets", "top_eigenvalue").dropna()
            )
        )
        unconverged = state.filter("top_eigenvalue IS NULL")
        if unconverged.isEmpty():
            return reduce(DataFrame.union, converged).withColumn(
                "mode_share", F.expr("top_eigenvalue / n_assets")
            )
    raise ConvergenceError(
        f"{unconverged.count()} eigenvalues are not within {tolerance} after {max_iterations} passes"
    )
