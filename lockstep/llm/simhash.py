"""SimHash fingerprints of sliding windows, and an index that finds all close ones, in built-in functions only.

Bit b of a window's fingerprint is set if it is set in most of the window's feature hashes (Charikar, 2002). The 64
counters are kept as bit planes: plane p holds bit p of every counter, so one bitwise operation serves all of them.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.sources.scratch import materialize

N_BLOCKS, BLOCK_BITS = 4, 16
# Features are added a few to a projection, which keeps each generated method small enough to be compiled.
_FEATURES_PER_STEP = 8


def _carry_save_add(planes: list[str], features: list[str], n_planes: int) -> list[str]:
    """The counters' planes after adding some features, by carry-save adders."""
    result, carries = [], features
    for level in range(n_planes):
        bits = [*carries, *planes[level : level + 1]]
        carries = []
        while len(bits) > 2:
            (a, b, c), bits = bits[:3], bits[3:]
            bits.append(f"(({a} ^ {b}) ^ {c})")
            carries.append(f"(({a} & {b}) | (({a} ^ {b}) & {c}))")
        if len(bits) == 2:
            carries.append(f"({bits[0]} & {bits[1]})")
        result.append(" ^ ".join(bits))
    return result


def _threshold_mask_sql(planes: list[str], count: int) -> str:
    """The bits whose counter has reached `count`."""
    reached = "-1L"
    for level, plane in enumerate(planes):
        reached = f"({plane} {'&' if count >> level & 1 else '|'} {reached})"
    return reached


def compute_window_fingerprints(
    rows: DataFrame, sizes: Sequence[int], featureless: str = "0L"
) -> DataFrame:
    """Replace the array of hashes `features` by `start`, `size` and `fingerprint` of all its windows of these sizes.

    The sizes rise, and `step` is the place of a window's among them. Each window's counters carry on from the next
    smaller one at the same start. `featureless` is the SQL of the fingerprint of a window of size 0.
    """
    others = [name for name in rows.columns if name != "features"]
    windows = rows.selectExpr(
        "*", f"explode(sequence(0, greatest(size(features) - {sizes[0]}, 0))) AS start"
    )
    kept, planes, counted = windows.columns, [], 0
    # A fingerprint is taken in the projection that adds the next features.
    due = {"fingerprint_0": featureless} if sizes[0] == 0 else {}
    for size in sizes:
        while counted < size:
            features = [
                f"coalesce(get(features, start + {n}), 0L)"
                for n in range(counted, size)
            ][:_FEATURES_PER_STEP]
            counted += len(features)
            sums = _carry_save_add(planes, features, counted.bit_length())
            planes = [f"plane_{level}" for level in range(len(sums))]
            added = due | dict(zip(planes, sums))
            windows = windows.selectExpr(
                *kept, *(f"{value} AS {name}" for name, value in added.items())
            )
            kept = [*kept, *due]
            due = (
                {f"fingerprint_{size}": _threshold_mask_sql(planes, size // 2 + 1)}
                if counted == size
                else {}
            )
    fingerprints = ", ".join(
        due.get(f"fingerprint_{size}", f"fingerprint_{size}") for size in sizes
    )
    stepped = f"posexplode(array({fingerprints})) AS (step, fingerprint)"
    return (
        windows.selectExpr(*others, "start", "size(features) - start AS room", stepped)
        .withColumn("size", F.lit(list(sizes))[F.col("step")])
        .filter("size <= room")
        .select(*others, "start", "size", "step", "fingerprint")
    )


def _block_key(block: str | int, flipped: str = "0") -> Column:
    bits = f"int(shiftright(fingerprint, {block} * {BLOCK_BITS}) & {2**BLOCK_BITS - 1}) ^ {flipped}"
    table = f"shiftleft(step, {(N_BLOCKS - 1).bit_length()}) | {block}"
    return F.expr(f"shiftleft({table}, {BLOCK_BITS}) | ({bits})")


def _build_key_bitmap(index: DataFrame, n_sizes: int) -> Column:
    """An array of 32 KB for each size, which has a bit set for every key of the index."""
    marks = index.selectExpr("shiftright(key, 6) AS word", "shiftleft(1L, key) AS bit")
    blanks = index.sparkSession.range(
        n_sizes * N_BLOCKS * 2**BLOCK_BITS // 64
    ).selectExpr("id", "0L")
    words = marks.union(blanks).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return materialize(
        words.selectExpr("sort_array(collect_list((word, bits))).bits AS bitmap")
    ).scalar()


def generate_probe_keys(
    windows: DataFrame, index: DataFrame, n_sizes: int
) -> DataFrame:
    """Each window once for every block whose `key` is in the index. A bitmap tells that far sooner than a join."""
    bitmap = _build_key_bitmap(index, n_sizes)
    marked = F.lit(0)
    for block in range(N_BLOCKS):
        key = _block_key(block)
        bit = F.call_function(
            "shiftright", F.get(bitmap, F.shiftright(key, 6)), key
        ).bitwiseAND(1)
        marked = marked.bitwiseOR(F.shiftleft(bit, block))
    blocks = windows.withColumn("marked", marked).filter("marked != 0")
    blocks = blocks.withColumn("block", F.explode(F.lit(list(range(N_BLOCKS))))).filter(
        "(marked >> block & 1) = 1"
    )
    return blocks.withColumn("key", _block_key("block")).drop("marked", "block")


def block_flip_masks(radius: int) -> list[int]:
    """How fingerprints within `radius` can differ in the block where they differ least."""
    choices = (
        combinations(range(BLOCK_BITS), n_bits)
        for n_bits in range(radius // N_BLOCKS + 1)
    )
    return [sum(1 << bit for bit in bits) for choice in choices for bits in choice]


def generate_index_keys(windows: DataFrame, radius: int) -> DataFrame:
    """Each window under enough keys that any window of its size within `radius` bits probes one of them.

    This is multi-index hashing (Norouzi et al., 2012), with the neighbours listed on the side of the index.
    """
    blocks = windows.withColumn("block", F.explode(F.lit(list(range(N_BLOCKS)))))
    flips = blocks.withColumn(
        "flip",
        F.expr(f"explode(array({', '.join(map(str, block_flip_masks(radius)))}))"),
    )
    return flips.withColumn("key", _block_key("block", "flip")).drop("block", "flip")
