"""Detect benchmark contamination in documents using only Spark built-in functions.

Sliding windows start at every word of every document, at each window size the items need, with word bigrams as SimHash
features. Sizes are rounded down by up to three words so that items of similar length share windows. Each item is
indexed by windows that cover it from first word to last, and also by half-length windows so that copies interrupted by
other text are found. A fingerprint match aligns the item with a candidate passage. All passages for a (document, item)
pair are then verified together against the actual words.

The index is broadcast in shards of bounded size. The corpus is scanned once per shard and is never shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm import simhash
from lockstep.llm.corpus import get_document_texts
from lockstep.operators.partitioning import salted_join
from lockstep.sources.scratch import materialize

# Feature counts are odd to avoid ties in fingerprint bits. A single word has zero features.
WINDOW_SIZES = (0, 1, *range(3, 64, 4))
_HALF_SIZES = tuple(range(7, 32, 4))

# Unicode ranges of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_CHARS = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_SPACED_SCRIPT_CHAR = f"[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPT_CHARS}]]"
# The first regex alternative is only a fast path for the second.
_WORDS_SQL = f"regexp_extract_all(lower(text), r'[a-z]+{_SPACED_SCRIPT_CHAR}*|{_SPACED_SCRIPT_CHAR}+|[{_WORD_CHARS}]', 0)"
# The lambda must not reference `words`: if Spark inlines that column, it re-tokenizes the text for every word.
_FEATURES_SQL = (
    "zip_with(slice(words, 1, greatest(size(words) - 1, 0)), slice(words, 2, size(words)), "
    "(word, next) -> xxhash64(word, next)) AS features"
)


def _shingles_sql(words_col: str, width: int | str) -> str:
    """Build SQL for the `width`-word shingles, in order. Shorter input produces a single shingle."""
    starts_sql = f"sequence(1, greatest(size({words_col}) - {width} + 1, 1))"
    return f"transform({starts_sql}, first -> array_join(slice({words_col}, first, {width}), ' '))"


def _build_weighted_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Deduplicate items by `words`, returning each with its hash (`item`), smallest `item_id` and shingles.

    Shingles are grouped into `classes` by how many items contain them, rarest first. Each has weight 1 / `n_items`.
    """
    tokenized = benchmark.selectExpr(
        "CAST(item_id AS long) AS item_id", f"{_WORDS_SQL} AS words"
    ).filter("size(words) > 0")
    distinct_items = tokenized.groupBy("words").agg(F.min("item_id").alias("item_id"))
    items = materialize(distinct_items.withColumn("item", F.xxhash64("words")))
    shingles = items.selectExpr(
        "item", f"posexplode({_shingles_sql('words', width)}) AS (place, shingle)"
    )
    shingle_counts = materialize(
        shingles.groupBy("shingle").agg(F.count_distinct("item").alias("n_items"))
    )
    frequency_classes = (
        salted_join(shingles, shingle_counts, ["shingle"], "item", size="n_items")
        .groupBy("item", "n_items")
        .agg(
            F.collect_set("shingle").alias("shingles"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
        .groupBy("item")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(n_items, shingles, first, last))) AS classes"
            )
        )
    )
    return materialize(items.join(frequency_classes, "item"))


def _shingle_weight_sql(shingles_expr: str = "class.shingles") -> str:
    return f"aggregate(classes, 0D, (total, class) -> total + size({shingles_expr}) / class.n_items)"


def _build_item_windows(items: DataFrame, width: int) -> tuple[DataFrame, list[int]]:
    """Return the fingerprinted windows that cover the items, and the window sizes used.

    If an item's rarest shingles account for at least half its weight, only their span is covered. Otherwise, a preamble
    shared by many items would make all of them candidates for every document that quotes it.
    """
    is_distinctive = (
        f"2 * size(classes[0].shingles) / classes[0].n_items >= {_shingle_weight_sql()}"
    )
    core_spans = items.selectExpr(
        "item",
        "size(words) AS n_words",
        f"IF({is_distinctive}, classes[0].first, 0) AS skipped",
        f"slice(words, skipped + 1, IF({is_distinctive}, classes[0].last + {width} - skipped, n_words)) AS core",
    )
    full_size_sql = (
        f"array_max(filter(array{WINDOW_SIZES}, whole -> whole < size(words))) AS whole"
    )
    half_size_sql = f"array_max(filter(array{_HALF_SIZES}, half -> 2 * half + 2 <= size(words))) AS half"
    features = materialize(
        core_spans.withColumnRenamed("core", "words").selectExpr(
            "*", full_size_sql, half_size_sql, _FEATURES_SQL
        )
    )
    sizes = sorted(
        features.selectExpr(
            "array_union(collect_set(whole), collect_set(half))"
        ).first()[0]
    ) or [0]
    windows = (
        _compute_fingerprints(features, sizes)
        .filter(
            "size IN (whole, half) AND (start + size + 1 = size(words) OR start % greatest(size, 1) = 0)"
        )
        .withColumns(
            {
                "item_start": F.expr("skipped + start"),
                "is_whole": F.expr("size = whole"),
            }
        )
        .select("item", "n_words", "item_start", "is_whole", "step", "fingerprint")
    )
    return materialize(windows), sizes


def _compute_fingerprints(features: DataFrame, sizes: list[int]) -> DataFrame:
    """Compute each window's SimHash. A single-word window has no bigrams, so it falls back to the word's hash."""
    return simhash.compute_window_fingerprints(
        features, sizes, featureless="xxhash64(get(words, start))"
    )


def _build_index(item_windows: DataFrame, radius: int) -> DataFrame:
    keys = simhash.generate_index_keys(item_windows.filter("is_whole"), radius)
    keys = keys.union(
        simhash.generate_index_keys(item_windows.filter("NOT is_whole"), radius // 2)
    )
    radius_sql = f"IF(is_whole, {radius}, {radius // 2}) AS radius"
    return keys.selectExpr(
        "key", "item", "n_words", "item_start", "fingerprint AS wanted", radius_sql
    )


def _candidates(windows: DataFrame, index: DataFrame, n_sizes: int) -> DataFrame:
    """Find candidate item positions by fingerprint match, each with a surrounding `passage` twice the item's length."""
    return (
        simhash.generate_probe_keys(windows, index, n_sizes)
        .join(F.broadcast(index), "key")
        .selectExpr(
            "*",
            "bit_count(fingerprint ^ wanted) AS distance",
            "greatest(start - item_start, 0) AS first_word",
        )
        .filter("distance <= radius")
        .withColumn(
            "passage",
            F.expr(
                "slice(words, greatest(first_word - int(n_words DIV 2), 0) + 1, 2 * n_words)"
            ),
        )
        .selectExpr(
            "doc_id",
            "item",
            "first_word",
            "passage",
            "radius + 1 - distance AS closeness",
        )
    )


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    radius: int = 11,
    index_rows: int = 2_000_000,
) -> DataFrame:
    """Return `doc_id, item_id, first_word, n_words, similarity` for each benchmark item found in a document.

    Words are lowercased runs of letters and digits, or single characters in scripts without spaces. `similarity` is the
    weighted fraction of the item's `width`-word shingles found around the document's matching windows, and must be at
    least `threshold`. Shingles shared by many items are down-weighted. The search finds every window within Hamming
    distance `radius` of a full item window, or half that for a half-length window, so no verbatim copy is missed.
    `first_word` is the start of the closest match, with ties going to the earliest. `index_rows` is the target number
    of rows per broadcast shard of the index.

    Items with identical words are reported under their smallest id. Items with no words or null text cannot match and
    are skipped. Documents are handled as in `flag_contamination`.
    """
    items = _build_weighted_items(benchmark, width)
    item_windows, sizes = _build_item_windows(items, width)
    index = _build_index(item_windows, radius)
    n_shards = index.count() // index_rows + 1
    features = (
        get_document_texts(documents)
        .selectExpr("doc_id", f"{_WORDS_SQL} AS words")
        .selectExpr("*", _FEATURES_SQL)
    )
    windows = _compute_fingerprints(features, sizes)
    shards = (
        index.filter(f"pmod(xxhash64(item, item_start), {n_shards}) = {shard}")
        for shard in range(n_shards)
    )
    candidates = reduce(
        DataFrame.union,
        [materialize(_candidates(windows, shard, len(sizes))) for shard in shards],
    )

    scored = candidates.groupBy("doc_id", "item", "first_word", "passage").agg(
        F.sum("closeness").alias("closeness")
    )
    passages = salted_join(
        scored, items.withColumn("n_words", F.size("words")), ["item"], "doc_id"
    )
    overlap_sql = f"array_intersect(flatten(classes.shingles), {_shingles_sql('passage', f'least({width}, n_words)')})"
    return (
        passages.groupBy("doc_id", "item", "item_id", "n_words")
        .agg(
            F.expr("min((-closeness, first_word)).first_word AS first_word"),
            F.expr(f"flatten(collect_set({overlap_sql})) AS found"),
            F.first("classes").alias("classes"),
        )
        .withColumn(
            "similarity",
            F.expr(
                f"{_shingle_weight_sql('array_intersect(class.shingles, found)')} / {_shingle_weight_sql()}"
            ),
        )
        .filter(F.col("similarity") >= threshold)
        .select("doc_id", "item_id", "first_word", "n_words", "similarity")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return each document's `contaminated` flag, match count, and the `item_id` and `similarity` of its best match.

    `options` are passed to `find_benchmark_passages`. Similarity ties go to the smallest item id. Null or empty text is
    never flagged, and nothing is flagged if the benchmark is empty. Texts are never truncated. Null and duplicate ids
    are handled as in `deduplicate_by_id`. Other columns are ignored, and empty `documents` produces empty output.
    """
    doc_ids = documents.selectExpr("CAST(doc_id AS long) AS doc_id").filter(
        "doc_id IS NOT NULL"
    )
    return (
        doc_ids.unionByName(
            find_benchmark_passages(documents, benchmark, **options),
            allowMissingColumns=True,
        )
        .groupBy("doc_id")
        .agg(
            F.expr("count(similarity) > 0 AS contaminated"),
            F.expr("count(similarity) AS n_items"),
            F.expr(
                "min(IF(similarity IS NULL, NULL, struct(-similarity, item_id))).item_id AS item_id"
            ),
            F.expr("coalesce(max(similarity), 0D) AS similarity"),
        )
    )
