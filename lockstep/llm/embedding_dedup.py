"""Exact cosine similarity self-join of embeddings within each label.

Similar vectors are close in at least one block of their rotated coordinates (see `subspaces`). Each block is
partitioned into grid cells, with the number of cells depending on the label's size. A vector is on the build side
(`is_host`) of its home cell and on the probe side of the other cells within its range. Each cell joins its build
vectors with each other and with its probe vectors. Unpartitioned blocks share one cell, so a vector is shuffled only
once for all of them. Three optimizations bound the work per task without losing any links:

1. A cell with too many build or probe vectors is split into tiles.
2. Vectors in a dense cluster (see `crowds`) are linked without pairwise comparison. They probe the unclustered
   vectors, and are on the build side only in dedicated cells, which only neighbouring clusters probe.
3. A tile emits each vector's link count and one edge to its local component root, rather than every pair.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.components import connected_components, merge_roots
from lockstep.llm.corpus import materialize_and_free_shuffle
from lockstep.llm.crowds import DenseCluster, find_dense_clusters
from lockstep.llm.subspaces import Subspaces, l2_normalize
from lockstep.llm.tasks import Rows, batch_by_size, map_partition_rows
from lockstep.llm.vectors import IS_FINITE_SQL, deduplicate_embeddings
from lockstep.operators.partitioning import salted_join, repartition_by_keys

# Cell key layout, from low to high bits: grid position, block index, build-side dense cluster id (0 if none).
_BLOCK_UNIT, _CROWD_UNIT = 1 << 32, 1 << 48
_ALL_BLOCKS = _CROWD_UNIT // _BLOCK_UNIT - 1
_VALUES_PER_BATCH = 1 << 16

SchemeFactory = Callable[[int], Subspaces]


def _assign_spaces(vectors: DataFrame, tile_values: int) -> DataFrame:
    """Filter to valid vectors and assign each a `space`: the smallest id with the same label and dimension."""
    valid_vectors = vectors.filter(
        f"label IS NOT NULL AND {IS_FINITE_SQL} AND exists(embedding, x -> x != 0)"
    )
    valid_vectors = valid_vectors.withColumn("n_dims", F.size("embedding"))
    spaces = valid_vectors.groupBy("label", "n_dims").agg(
        F.min("vec_id").alias("space"), F.count("*").alias("n_vectors")
    )
    return salted_join(
        valid_vectors,
        materialize_and_free_shuffle(spaces),
        ["label", "n_dims"],
        "vec_id",
        size="n_vectors",
    ).selectExpr(
        "vec_id",
        "embedding",
        "space",
        "n_vectors",
        f"ceil({tile_values} / n_dims) AS tile_rows",
    )


def _assign_grid_cells(
    scheme: Subspaces,
    blocks: np.ndarray,
    cluster_id: int,
    depth: int,
    build_mask: np.ndarray,
    probe_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield vector indices, cell keys and build-side flags for each block of one grid.

    If two build vectors are in different cells, only the one in the lower cell probes the other.
    """
    (active_indices,) = np.nonzero(build_mask | probe_mask)
    for block, points in enumerate(blocks) if depth else [(_ALL_BLOCKS, blocks[0])]:
        home_cells, rows, cells = scheme.cells(points[active_indices], depth)
        indices = active_indices[rows]
        home_cells = home_cells[rows]
        is_build = build_mask[indices] & (cells == home_cells)
        is_assigned = is_build | (
            probe_mask[indices] & (~build_mask[indices] | (cells > home_cells))
        )
        yield indices[
            is_assigned
        ], cluster_id * _CROWD_UNIT + block * _BLOCK_UNIT + cells[
            is_assigned
        ], is_build[
            is_assigned
        ]


def _assign_vector_cells(
    vectors: list[np.ndarray], scheme: Subspaces, depth: int, crowds: list[DenseCluster]
) -> Rows:
    """Return each vector's dense cluster id (0 if none), cell keys and build-side flags."""
    unit_vectors = l2_normalize(vectors)
    blocks = scheme.rotate(unit_vectors)
    cluster_ids = np.zeros(len(unit_vectors), np.int64)
    for cluster in crowds:
        cluster_ids[cluster.holds(unit_vectors)] = cluster.number
    assignments = list(
        _assign_grid_cells(
            scheme, blocks, 0, depth, cluster_ids == 0, np.ones(len(unit_vectors), bool)
        )
    )
    for cluster in crowds:
        build_mask = cluster_ids == cluster.number
        probe_mask = (cluster_ids > cluster.number) & cluster.may_link(
            unit_vectors, scheme.threshold
        )
        assignments += _assign_grid_cells(
            scheme, blocks, cluster.number, 0, build_mask, probe_mask
        )
    indices, cells, is_build = map(np.concatenate, zip(*assignments))
    order = np.argsort(indices, kind="stable")
    ends = np.bincount(indices).cumsum()
    return zip(
        cluster_ids.tolist(),
        np.split(cells[order], ends),
        np.split(is_build[order], ends),
    )


def _assign_row_cells(
    rows: Rows, scheme_for: SchemeFactory, crowds: dict[int, list[DenseCluster]]
) -> Rows:
    get_depth = cache(lambda n_dims, n_parts: scheme_for(n_dims).grid_depth(n_parts))
    for batch in batch_by_size(rows, lambda row: len(row[1]), _VALUES_PER_BATCH):
        # Spaces without dense clusters share grids, so many small labels can be assigned in one call.
        rows_by_grid = defaultdict(list)
        for vec_id, vector, space, n_vectors, tile_rows in batch:
            n_unclustered = n_vectors - sum(
                cluster.size for cluster in crowds.get(space, ())
            )
            depth = get_depth(len(vector), ceil(n_unclustered / tile_rows))
            rows_by_grid[len(vector), depth, space if space in crowds else None].append(
                (vec_id, vector, space, tile_rows)
            )
        for (n_dims, depth, space), grid_rows in rows_by_grid.items():
            assignments = _assign_vector_cells(
                [grid_row[1] for grid_row in grid_rows],
                scheme_for(n_dims),
                depth,
                crowds.get(space, []),
            )
            yield from (
                grid_row + assignment
                for grid_row, assignment in zip(grid_rows, assignments)
            )


def _tiles(assigned_vectors: DataFrame) -> DataFrame:
    """Replicate each vector to its tiles. A tile pairs two partitions of a cell, or a build partition with itself."""
    assignments = assigned_vectors.selectExpr(
        "vec_id", "embedding", "space", "tile_rows", "inline(arrays_zip(cell, is_host))"
    )
    needs_self_join = f"cell < {_CROWD_UNIT}"
    cells = assignments.groupBy("space", "cell").agg(
        F.expr("ceil(count_if(is_host) / max(tile_rows)) AS n_host_parts"),
        F.expr("ceil(count_if(NOT is_host) / max(tile_rows)) AS n_guest_parts"),
        F.count("*").alias("n_seats"),
    )
    active_cells = materialize_and_free_shuffle(
        cells.filter(
            f"n_host_parts > 0 AND IF({needs_self_join}, n_seats > 1, n_guest_parts > 0)"
        )
    )
    part = "IF(is_host, pmod(xxhash64(vec_id), n_host_parts), n_host_parts + pmod(xxhash64(vec_id), n_guest_parts))"
    first_other_part = f"IF(is_host AND NOT {needs_self_join}, n_host_parts, 0)"
    last_other_part = "n_host_parts + IF(is_host, n_guest_parts, 0) - 1"
    return (
        salted_join(
            assignments, active_cells, ["space", "cell"], "vec_id", size="n_seats"
        )
        .selectExpr(
            "*",
            f"{part} AS part",
            f"explode(sequence({first_other_part}, {last_other_part})) AS met",
        )
        .withColumns({"low": F.least("part", "met"), "high": F.greatest("part", "met")})
        .select("space", "cell", "low", "high", "part", "vec_id", "embedding")
    )


def _join_tiles(rows: Rows, scheme_for: SchemeFactory) -> Rows:
    for (_, cell, low, high), tile in groupby(rows, itemgetter(0, 1, 2, 3)):
        *_, parts, vec_ids, vectors = zip(*tile)
        block = cell % _CROWD_UNIT // _BLOCK_UNIT
        n_build = None if low == high else parts.count(low)
        vec_ids, n_links, root = (
            np.array(vec_ids),
            np.zeros(len(vectors), np.int64),
            np.arange(len(vectors)),
        )
        scheme = scheme_for(len(vectors[0]))
        unit_vectors = l2_normalize(vectors)
        for block_index in range(scheme.n_blocks) if block == _ALL_BLOCKS else [block]:
            for left_indices, right_indices in scheme.links(
                unit_vectors, block_index, n_build
            ):
                np.add.at(n_links, np.concatenate([left_indices, right_indices]), 1)
                root = merge_roots(root, left_indices, right_indices)
        yield from zip(
            *(
                column[n_links > 0].tolist()
                for column in (vec_ids, n_links, vec_ids[root])
            )
        )


def _link_dense_clusters(assigned_vectors: DataFrame) -> DataFrame:
    members = assigned_vectors.filter("crowd > 0").select("vec_id", "crowd")
    # Safe to broadcast: there are fewer dense clusters than sampled vectors.
    clusters = F.broadcast(
        members.groupBy("crowd").agg(
            F.expr("count(*) - 1 AS n_links"), F.min("vec_id").alias("root")
        )
    )
    return members.join(clusters, "crowd").select("vec_id", "n_links", "root")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    block_dims: int = 8,
    tile_values: int = 1 << 19,
    sample_size: int = 2048,
) -> DataFrame:
    """Return `vec_id, n_links, component_id, kept` for every `embedding`, keeping the smallest id per component.

    Two vectors are linked if they have the same `label` and dimension, and their cosine similarity in double precision
    is at least `threshold`. `n_links` counts a vector's direct links, including those to exact duplicates, and
    `component_id` is the smallest id in its connected component. Each side of a tile holds about `tile_values` vector
    elements. At most `sample_size` vectors are collected to detect dense clusters. Neither setting affects the result.

    A vector that is null, empty or zero, has a null or non-finite element, or has a null label has no links and is
    kept. Null and duplicate ids are handled as in `deduplicate_by_id`. Other columns are ignored, and empty input
    returns an empty result.
    """
    if not 0 < threshold < 1 or block_dims.bit_count() != 1:
        raise ValueError(
            "the threshold must lie between 0 and 1, and a block must have a power of two of coordinates"
        )
    scheme_for = partial(Subspaces, threshold=threshold, block_dims=block_dims)
    vectors = deduplicate_embeddings(embeddings, "label")
    valid_vectors = _assign_spaces(vectors, tile_values)
    assigned_vectors = materialize_and_free_shuffle(
        map_partition_rows(
            valid_vectors,
            partial(
                _assign_row_cells,
                scheme_for=scheme_for,
                crowds=find_dense_clusters(valid_vectors, threshold, sample_size),
            ),
            f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, space long, tile_rows long, crowd int, "
            "cell array<long>, is_host array<boolean>",
        )
    )
    tile_keys = "space", "cell", "low", "high"
    tile_links = map_partition_rows(
        repartition_by_keys(_tiles(assigned_vectors), *tile_keys).sortWithinPartitions(
            *tile_keys, "part", "vec_id"
        ),
        partial(_join_tiles, scheme_for=scheme_for),
        "vec_id long, n_links long, root long",
    )
    links = materialize_and_free_shuffle(
        tile_links.union(_link_dense_clusters(assigned_vectors))
    )
    components = connected_components(links.select("vec_id", "root"))
    partial_results = (
        vectors.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")
        .union(links.select("vec_id", "n_links", "vec_id"))
        .union(components.selectExpr("node", "0L", "component"))
    )
    return (
        partial_results.groupBy("vec_id")
        .agg(
            F.sum("n_links").alias("n_links"),
            F.min("component_id").alias("component_id"),
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )
