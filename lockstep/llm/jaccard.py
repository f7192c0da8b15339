"""Exact self-join of documents by the Jaccard similarity of their word shingles.

The blocks of each document's parity sketches serve as blocking keys (see `parity`). Six optimizations avoid most
comparisons among duplicates or documents that share a passage, without losing any links:

1. A document with more unique blocks than allowed mismatches has no match. This filters out most documents.
2. Documents with identical shingle sets are deduplicated to one representative.
3. Matching documents share several blocks, so prefix filtering can drop a document's most frequent ones.
4. Documents are joined in groups (the `family` column). Each block picks one of its documents as leader by hash, and a
   document takes the most common leader among its blocking keys. Members similar to their leader are not compared
   with each other.
5. A document is compared with the leader of a large group first. If the two are similar it is already connected, and
   if they are too far apart, the triangle inequality rules out every member.
6. Loosely similar copies of one text form many small groups that all share blocks. These are pooled, so a document is
   shuffled once per full partition of the pool instead of once per group.

The remaining candidates are compared in bounded-size tiles, each pairing two group partitions. The cost is quadratic
only among documents that are near the threshold but do not match. Every join on a set, block, leader or group is
salted to handle skew, since a single key may cover a large share of the corpus.
"""

from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lockstep.llm.components import connected_components
from lockstep.llm.corpus import get_document_texts, materialize_and_free_shuffle
from lockstep.llm.parity import ParityScheme
from lockstep.llm.tasks import Rows, map_partition_rows
from lockstep.operators.partitioning import salted_join, repartition_by_keys

PART_BYTES = 1 << 20
# Added to each document's text size when sizing partitions, to bound the number of short documents per tile.
_DOCUMENT_OVERHEAD_BYTES = 500
_ROUNDING_TOLERANCE = 1e-9
# Groups are pooled only when more than this many share a blocking key.
_GROUP_POOLING_THRESHOLD = 4


def _emit_block_keys(rows: Rows, scheme: ParityScheme) -> Rows:
    for doc_id, text in rows:
        hashes = scheme.hashes(text)
        for band_index, band in enumerate(scheme.bands(len(hashes))):
            yield doc_id, band_index, scheme.block_keys(hashes, band)


def _sketch_shingle_sets(rows: Rows, scheme: ParityScheme) -> Rows:
    for doc_id, text, unique_block_counts in rows:
        hashes, n_unique_by_band = scheme.hashes(text), dict(unique_block_counts or ())
        slack = scheme.slack(len(hashes))
        bands = [
            band
            for band_index, band in enumerate(scheme.bands(len(hashes)))
            if n_unique_by_band.get(band_index, 0) <= slack
        ]
        if bands:
            keys = [scheme.block_keys(hashes, band) for band in bands]
            yield doc_id, len(hashes), slack, xxh3_128_digest(hashes), keys, text
        else:
            yield doc_id, len(hashes), slack, None, None, None


def _build_shingle_sets(documents: DataFrame, scheme: ParityScheme) -> DataFrame:
    """Return `n_shingles` for every document, plus `digest`, `sketches` and `text` for those that may have a match."""
    texts = get_document_texts(documents).selectExpr(
        "doc_id", "CAST(text AS binary) AS text"
    )
    unique_block_counts = (
        map_partition_rows(
            texts,
            partial(_emit_block_keys, scheme=scheme),
            "doc_id long, band int, keys array<long>",
        )
        .selectExpr("doc_id", "band", "explode(keys) AS key")
        .groupBy("key")
        .agg(
            F.count("*").alias("n_holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("band").alias("band"),
        )
        .filter("n_holders = 1")
        .groupBy("doc_id", "band")
        .count()
        .groupBy("doc_id")
        .agg(F.expr("map_from_entries(collect_list(struct(band, count))) AS unshared"))
    )
    shingle_sets = map_partition_rows(
        texts.join(materialize_and_free_shuffle(unique_block_counts), "doc_id", "left"),
        partial(_sketch_shingle_sets, scheme=scheme),
        "doc_id long, n_shingles long, slack long, digest binary, sketches array<array<long>>, text binary",
    )
    return materialize_and_free_shuffle(shingle_sets)


def _select_representatives(shingle_sets: DataFrame) -> DataFrame:
    """Return the smallest document id and `n_copies` for each shingle set `digest`."""
    by_digest = shingle_sets.filter("digest IS NOT NULL").groupBy("digest")
    return materialize_and_free_shuffle(
        by_digest.agg(
            F.min("doc_id").alias("representative"), F.count("*").alias("n_copies")
        )
    )


def _select_blocking_keys(distinct_sets: DataFrame) -> DataFrame:
    """Select each set's blocking `keys` by prefix filtering, and assign its `leader`.

    Matching sets agree on all but `slack` blocks. With blocks in a global frequency order, the rarest block that two
    matching sets share is therefore among the `slack + 1` rarest of each.
    """
    blocks = distinct_sets.selectExpr(
        "doc_id", "slack", "posexplode(sketches) AS (band, keys)"
    ).selectExpr(
        "doc_id", "band", "size(keys) - slack AS n_agreeing", "explode(keys) AS key"
    )
    block_leader = F.min_by("doc_id", F.xxhash64("doc_id")).alias("leader")
    block_stats = blocks.groupBy("key").agg(
        F.count("*").alias("n_holders"), block_leader
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("n_holders"), "key"
    )
    return (
        salted_join(
            blocks,
            materialize_and_free_shuffle(block_stats.filter("n_holders > 1")),
            ["key"],
            "doc_id",
            size="n_holders",
        )
        .repartition("doc_id")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter("rank >= n_agreeing")
        .groupBy("doc_id")
        .agg(
            F.mode("leader", deterministic=True).alias("leader"),
            F.collect_list("key").alias("keys"),
        )
    )


def _compute_leader_distances(rows: Rows, scheme: ParityScheme) -> Rows:
    """Replace each row's last two fields, the text and leader text, with their Jaccard distance and a match flag."""
    get_leader_shingles = lru_cache(1)(scheme.shingles)
    for *other_fields, text, leader_text in rows:
        if text == leader_text:
            yield *other_fields, 0.0, True
            continue
        doc_shingles = scheme.shingles(text)
        leader_shingles = get_leader_shingles(leader_text)
        total = len(doc_shingles) + len(leader_shingles)
        overlap = len(doc_shingles & leader_shingles)
        yield *other_fields, 1 - overlap / (total - overlap), scheme.within_reach(
            total - 2 * overlap, total
        )


def _summarize_groups(members: DataFrame, part_bytes: int) -> DataFrame:
    """Compute `n_parts`, `n_members` and `radius` for each group."""
    n_parts = F.least(F.ceil(F.sum("n_bytes") / part_bytes), F.count("*"))
    aggregations = (
        n_parts.alias("n_parts"),
        F.count("*").alias("n_members"),
        F.max("distance").alias("radius"),
    )
    return materialize_and_free_shuffle(members.groupBy("family").agg(*aggregations))


def _pool_overlapping_groups(members: DataFrame, part_bytes: int) -> DataFrame:
    """Merge each group that shares a block with many others into the unlinked group of the largest one's leader.

    Large linked groups are not pooled, since their leaders are used to prune comparisons.
    """
    group_stats = _summarize_groups(members, part_bytes)
    group_keys = members.selectExpr("family", "explode(keys) AS key").distinct()
    keys_with_stats = materialize_and_free_shuffle(
        salted_join(group_keys, group_stats, ["family"], "key", size="n_members")
    )
    largest = F.expr("max((n_members, family.leader AS leader)) AS largest")
    hot_keys = materialize_and_free_shuffle(
        keys_with_stats.groupBy("key")
        .agg(F.count("*").alias("n"), largest)
        .filter(f"n > {_GROUP_POOLING_THRESHOLD}")
    )
    pools = materialize_and_free_shuffle(
        salted_join(
            keys_with_stats.filter("n_parts = 1 OR NOT family.linked"),
            hot_keys,
            ["key"],
            "family",
            size="n",
        )
        .groupBy("family", "n_members")
        .agg(F.expr("struct(max(largest).leader AS leader, false AS linked) AS pool"))
    )
    with_pools = salted_join(
        members, pools, ["family"], "doc_id", how="left", size="n_members"
    )
    return materialize_and_free_shuffle(
        with_pools.withColumn("family", F.coalesce("pool", "family")).select(
            members.columns
        )
    )


def _find_candidate_groups(members: DataFrame, part_bytes: int) -> DataFrame:
    """Pair each member with every `other` group that shares a blocking key, adding that group's size and `radius`.

    A group is identified by its `leader` and whether its members are `linked` to it. Only unlinked groups are
    self-joined.
    """
    group_expr = "struct(leader, linked) AS family"
    size_expr = f"length(text) + {_DOCUMENT_OVERHEAD_BYTES} AS n_bytes"
    members = _pool_overlapping_groups(
        members.selectExpr("doc_id", group_expr, "keys", size_expr, "distance"),
        part_bytes,
    )
    members = salted_join(
        members,
        _summarize_groups(members, part_bytes),
        ["family"],
        "doc_id",
        size="n_members",
    )
    member_keys = members.selectExpr(
        "doc_id", "family", "n_parts", "radius", "explode(keys) AS key"
    )
    group_keys = materialize_and_free_shuffle(
        member_keys.selectExpr(
            "key", "family AS other", "n_parts AS n_other_parts", "radius"
        ).distinct()
    )
    return (
        salted_join(member_keys.drop("radius"), group_keys, ["key"], "doc_id")
        .filter("other != family OR NOT family.linked")
        .drop("key")
        .distinct()
    )


def _prune_by_leader_distance(
    meetings: DataFrame,
    texts: DataFrame,
    leaders: DataFrame,
    scheme: ParityScheme,
    threshold: float,
) -> tuple[DataFrame, DataFrame]:
    """Compare members with the leaders of large linked groups. Return the remaining candidates and the leader links."""
    is_large = "other.linked AND n_other_parts > 1"
    leader_candidates = materialize_and_free_shuffle(
        meetings.filter(is_large).selectExpr("doc_id", "other.leader", "radius")
    )
    leader_texts = materialize_and_free_shuffle(
        leaders.join(leader_candidates, "leader", "left_semi")
    )
    pairs = salted_join(
        texts.join(leader_candidates, "doc_id"), leader_texts, ["leader"], "doc_id"
    )
    distances = materialize_and_free_shuffle(
        map_partition_rows(
            pairs.select("doc_id", "leader", "radius", "text", "leader_text"),
            partial(_compute_leader_distances, scheme=scheme),
            "doc_id long, leader long, radius double, distance double, linked boolean",
        )
    )
    unresolved = distances.filter(
        f"NOT linked AND distance - radius <= {1 - threshold + _ROUNDING_TOLERANCE}"
    )
    unresolved_keys = unresolved.selectExpr(
        "doc_id", "struct(leader, true AS linked) AS other"
    )
    remaining = meetings.filter(f"NOT ({is_large})").unionByName(
        meetings.join(unresolved_keys, unresolved_keys.columns, "left_semi")
    )
    return remaining, distances.filter("linked").select("leader", "doc_id")


def _tiles(meetings: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each member's text to every partition of each of its candidate groups."""
    return (
        texts.join(meetings, "doc_id")
        .withColumn("other_part", F.expr("explode(sequence(0L, n_other_parts - 1))"))
        .selectExpr(
            "doc_id",
            "text",
            "concat_ws('/', family.leader, family.linked, pmod(xxhash64(doc_id), n_parts)) AS own",
            "concat_ws('/', other.leader, other.linked, other_part) AS met",
        )
        .selectExpr(
            "least(own, met) AS left",
            "greatest(own, met) AS right",
            "own < met AS is_left",
            "doc_id",
            "text",
        )
    )


def _compare_tiles(rows: Rows, scheme: ParityScheme, every_link: bool) -> Rows:
    for (left, right), tile in groupby(rows, itemgetter(0, 1)):
        _, _, is_left, doc_ids, texts = zip(*tile)
        if left == right or 0 < sum(is_left) < len(texts):
            for i, j, similarity in scheme.links(
                texts, None if left == right else sum(is_left), every_link
            ):
                yield *sorted((doc_ids[i], doc_ids[j])), similarity


def _find_tile_links(
    meetings: DataFrame, texts: DataFrame, scheme: ParityScheme, every_link: bool
) -> DataFrame:
    tiles = repartition_by_keys(_tiles(meetings, texts), "left", "right")
    return map_partition_rows(
        tiles.sortWithinPartitions("left", "right", F.desc("is_left"), "doc_id"),
        partial(_compare_tiles, scheme=scheme, every_link=every_link),
        "doc_a long, doc_b long, similarity double",
    )


def _candidates(shingle_sets: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return `doc_id, leader, keys, text` for each distinct set with a blocking key that occurs in another set."""
    representative_ids = representatives.selectExpr("representative AS doc_id")
    candidate_sets = shingle_sets.filter("digest IS NOT NULL")
    distinct_sets = materialize_and_free_shuffle(
        candidate_sets.select("doc_id", "slack", "sketches").join(
            representative_ids, "doc_id", "left_semi"
        )
    )
    return materialize_and_free_shuffle(_select_blocking_keys(distinct_sets)).join(
        candidate_sets.select("doc_id", "text"), "doc_id"
    )


def _map_to_representatives(
    shingle_sets: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return `doc_id, n_shingles, representative` for every document."""
    columns = "doc_id", "n_shingles"
    singletons = shingle_sets.filter("digest IS NULL").selectExpr(
        *columns, "doc_id AS representative"
    )
    with_representatives = salted_join(
        shingle_sets, representatives, ["digest"], "doc_id", size="n_copies"
    )
    return with_representatives.select(*columns, "representative").union(singletons)


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    part_bytes: int = PART_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set's representative.

    Returns `doc_a, doc_b, similarity` between representatives, the smaller id first, and `doc_id, n_shingles,
    representative` for every document. Edge cases are handled as in `find_near_duplicates`.
    """
    scheme = ParityScheme(width, threshold)
    shingle_sets = _build_shingle_sets(documents, scheme)
    representatives = _select_representatives(shingle_sets)
    members = materialize_and_free_shuffle(
        _candidates(shingle_sets, representatives).selectExpr(
            "*", "1D AS distance", "false AS linked"
        )
    )
    links = _find_tile_links(
        _find_candidate_groups(members, part_bytes),
        members.select("doc_id", "text"),
        scheme,
        every_link=True,
    )
    return links, _map_to_representatives(shingle_sets, representatives)


def find_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id, n_shingles, component_id` for every document.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.
    `component_id` is the smallest id in the connected component. A null, empty or blank text has no shingles and no
    links. Texts are never truncated. Null and duplicate ids are handled as in `deduplicate_by_id`. Other columns are
    ignored, and empty input returns an empty result.
    """
    scheme = ParityScheme(width, threshold)
    shingle_sets = _build_shingle_sets(documents, scheme)
    representatives = _select_representatives(shingle_sets)
    leaders = shingle_sets.filter("digest IS NOT NULL").selectExpr(
        "doc_id AS leader", "text AS leader_text"
    )
    with_leaders = salted_join(
        _candidates(shingle_sets, representatives), leaders, ["leader"], "doc_id"
    )
    members = materialize_and_free_shuffle(
        map_partition_rows(
            with_leaders.selectExpr(
                "doc_id", "leader", "keys", "text", "text AS compared", "leader_text"
            ),
            partial(_compute_leader_distances, scheme=scheme),
            "doc_id long, leader long, keys array<long>, text binary, distance double, linked boolean",
        )
    )
    texts = members.select("doc_id", "text")
    candidate_groups, links = _prune_by_leader_distance(
        materialize_and_free_shuffle(_find_candidate_groups(members, part_bytes)),
        texts,
        leaders,
        scheme,
        threshold,
    )
    links = links.union(
        _find_tile_links(candidate_groups, texts, scheme, every_link=False).drop(
            "similarity"
        )
    )
    components = connected_components(
        links.union(members.filter("linked").select("leader", "doc_id"))
    )
    roots = representatives.join(
        components.toDF("representative", "component"), "representative", "left"
    ).selectExpr(
        "digest", "coalesce(component, representative) AS representative", "n_copies"
    )
    return _map_to_representatives(shingle_sets, roots).withColumnRenamed(
        "representative", "component_id"
    )
