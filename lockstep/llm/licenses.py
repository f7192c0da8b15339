"""License notice detection with an exact set-similarity join, using only built-in Spark functions.

Tokens are word bigrams. A block of text matches a notice if it contains enough of the notice's tokens. Blocks overlap
by half and are twice as long as the longest notice, so every notice fits entirely within one block.

Both sides order their tokens by corpus frequency, rarest first, and are joined on their prefixes using the length and
positional filters of PPJoin (Xiao et al., 2008). Tokens that appear in no notice cannot contribute to an overlap and
are dropped during the scan, so no text is shuffled.
"""

import re
from collections.abc import Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.corpus import get_document_texts
from lockstep.llm.license_notices import NOTICES, PHRASES
from lockstep.sources.scratch import materialize

# Matches runs of digits, lowercase a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Capped because the notice tokens are broadcast.
MAX_NOTICE_TOKENS = 1_000_000

LabeledTexts = Sequence[tuple[str, str]]


def _tokenize_text(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _tokenize_column(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.translate(text_col, ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _build_notice_tokens(
    spark: SparkSession, notices: LabeledTexts, threshold: float
) -> DataFrame:
    """Return one row per distinct `token` of each `notice`, with its label and minimum required overlap (`needs`)."""
    lengths = [len(_tokenize_text(text)) for _, text in notices]
    if (
        min(lengths, default=0) < 2
        or sum(lengths) > MAX_NOTICE_TOKENS
        or not 0 < threshold <= 1
    ):
        raise ValueError(
            f"give notices of two words or more, {MAX_NOTICE_TOKENS} in all, and a threshold in (0, 1]"
        )
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    bigrams_expr = "transform(sequence(1, size(words) - 1), first -> array_join(slice(words, first, 2), ' '))"
    return (
        spark.tvf.posexplode(F.array(*(F.lit(list(notice)) for notice in notices)))
        .selectExpr("pos AS notice", "col[0] AS label", "col[1] AS wording")
        .select("notice", "label", _tokenize_column("wording"))
        .withColumn("tokens", F.array_distinct(F.expr(bigrams_expr)))
        .withColumn(
            "needs",
            F.expr(
                f"(size(tokens) * {numerator}L + {denominator - 1}) DIV {denominator}"
            ),
        )
        .selectExpr("notice", "label", "needs", "explode(tokens) AS token")
    )


def _match_phrases_at_position(phrases: LabeledTexts) -> Column:
    """Return the labels of the phrases that start at position `place` in `words`."""
    matches = [
        F.when(
            F.slice("words", F.col("place") + 1, len(_tokenize_text(phrase)))
            == F.lit(_tokenize_text(phrase)),
            label,
        )
        for label, phrase in phrases
    ]
    return F.array(*matches).cast("array<string>")


def _find_token_positions(
    documents: DataFrame, vocabulary: DataFrame, phrases: LabeledTexts
) -> DataFrame:
    """Return the position (`place`) of each notice `token`, plus every document's first position even if unmatched."""
    word_positions = (
        get_document_texts(documents)
        .select("doc_id", _tokenize_column("text"))
        .selectExpr("doc_id", "words", "posexplode_outer(words) AS (place, word)")
    )
    return (
        word_positions.join(
            F.broadcast(vocabulary),
            F.expr("token = concat(word, ' ', get(words, place + 1))"),
            "left",
        )
        .filter("token IS NOT NULL OR coalesce(place, 0) = 0")
        .select(
            "doc_id",
            F.size("words").alias("n_words"),
            "place",
            "token",
            _match_phrases_at_position(phrases).alias("phrases"),
        )
    )


def _match_notice_blocks(
    token_positions: DataFrame, notice_tokens: DataFrame, stride: int
) -> DataFrame:
    hits = token_positions.filter("token IS NOT NULL")
    frequencies = F.broadcast(
        materialize(hits.groupBy("token").agg(F.count("*").alias("frequency")))
    )
    tokens_by_frequency = F.expr(
        "sort_array(collect_set(struct(coalesce(frequency, 0), token))).token AS tokens"
    )
    notices = (
        notice_tokens.join(frequencies, "token", "left")
        .groupBy("notice", "label", "needs")
        .agg(tokens_by_frequency)
    )
    notices = materialize(notices.withColumnRenamed("tokens", "wanted"))
    min_overlap = notices.agg(F.min("needs")).first()[0]
    blocks = (
        hits.join(frequencies, "token")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(greatest(place DIV {stride} - 1, 0), place DIV {stride}))"
            ),
        )
        .groupBy("doc_id", "block")
        .agg(tokens_by_frequency)
        .filter(f"size(tokens) >= {min_overlap}")
    )
    # Prefix filter: if two sets share n tokens, the rarest shared token is followed by at least n - 1 others in both.
    notice_prefixes = notices.selectExpr(
        "notice",
        "needs",
        "posexplode(slice(wanted, 1, size(wanted) - needs + 1)) AS (notice_rank, token)",
    )
    block_prefixes = blocks.selectExpr(
        "*",
        f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap} + 1)) AS (block_rank, token)",
    )
    length_filter = F.expr("size(tokens) >= needs")
    positional_filter = F.expr("size(tokens) - block_rank >= needs")
    return (
        block_prefixes.join(F.broadcast(notice_prefixes), "token")
        .filter(length_filter & positional_filter)
        .join(F.broadcast(notices.drop("needs")), "notice")
        .withColumn("common", F.array_intersect("wanted", "tokens"))
        .filter("size(common) >= needs AND token = get(common, 0)")
        .withColumn("score", F.size("common") / F.size("wanted"))
        .selectExpr(
            "doc_id", f"block * {stride} AS block_start", "notice", "label", "score"
        )
    )


def _scan(
    documents: DataFrame, notices: LabeledTexts, phrases: LabeledTexts, threshold: float
) -> tuple[DataFrame, DataFrame]:
    reference_texts = [*notices, *phrases]
    notice_tokens = _build_notice_tokens(
        documents.sparkSession, reference_texts, threshold
    )
    token_positions = materialize(
        _find_token_positions(
            documents, notice_tokens.select("token").distinct(), phrases
        )
    )
    return token_positions, _match_notice_blocks(
        token_positions,
        notice_tokens,
        max(len(_tokenize_text(text)) for _, text in reference_texts),
    )


def find_matching_blocks(
    documents: DataFrame, notices: LabeledTexts = NOTICES, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id, block_start, notice, label, score` for blocks with notice containment of at least `threshold`."""
    return _scan(documents, notices, (), threshold)[1]


def scan_licenses(
    documents: DataFrame,
    notices: LabeledTexts = NOTICES,
    phrases: LabeledTexts = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the licenses that each document names or quotes.

    `n_base`, `first_word`, `last_word` and `base_labels` describe the exact matches of `phrases`. `labels` also
    includes the labels of `notices` that a block matches at or above the threshold, and `score` is the highest
    containment among them, or 0 if there are none. Labels are distinct, sorted and comma-separated.

    A null text is treated as empty and has no words. Texts are never truncated. Null and duplicate ids are handled as
    in `deduplicate_by_id`. Other columns are ignored, and empty input returns an empty result.
    """
    token_positions, blocks = _scan(documents, notices, phrases, threshold)
    phrase_matches = token_positions.selectExpr(
        "doc_id",
        "CAST(place AS long) AS place",
        "explode(array_compact(phrases)) AS base_label",
    )
    word_counts = token_positions.filter("coalesce(place, 0) = 0").selectExpr(
        "doc_id", "CAST(n_words AS long) AS n_words"
    )
    partial_results = word_counts.unionByName(
        phrase_matches.withColumn("label", F.col("base_label")),
        allowMissingColumns=True,
    ).unionByName(blocks.select("doc_id", "label", "score"), allowMissingColumns=True)
    return partial_results.groupBy("doc_id").agg(
        F.expr("max(n_words) AS n_words"),
        F.expr("count(base_label) AS n_base"),
        F.expr("min(place) AS first_word"),
        F.expr("max(place) AS last_word"),
        F.expr("array_join(sort_array(collect_set(base_label)), ',') AS base_labels"),
        F.expr("array_join(sort_array(collect_set(label)), ',') AS labels"),
        F.expr("coalesce(max(score), 0D) AS score"),
    )
