"""Format conversations as training text with a per-token loss mask.

Each turn is rendered as `<|turn|>role<|text|>text<|end|>`. The three markers are special tokens, so no token crosses a
text boundary. Anything in the input that resembles a control token is escaped to prevent marker injection.
"""

import hashlib
import re
from collections.abc import Collection, Iterable
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lockstep.llm.byte_bpe import ByteBpe
from lockstep.llm.prefix_sums import with_exclusive_prefix_sum
from lockstep.llm.tasks import WorkerSingleton, Rows, map_partition_rows
from lockstep.operators.partitioning import salted_join, repartition_by_keys
from lockstep.sources.scratch import materialize

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"

# Matches the position after the first character of <|, <s>, </s>, [INST] and [/INST]. Escaping inserts a backslash
# there even if backslashes are already present, which makes it reversible.
_CONTROL_TOKEN_PATTERN = r"(?:(?<=<)(?=\\*(?:\||/?s>))|(?<=\[)(?=\\*/?INST\]))"
_TO_ESCAPE = re.compile(_CONTROL_TOKEN_PATTERN)
_ESCAPED = re.compile(_CONTROL_TOKEN_PATTERN + r"\\")
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL
)


def escape(text: str) -> str:
    """Escape control tokens, leaving all other text unchanged."""
    return _TO_ESCAPE.sub(r"\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub("", text) if "\\" in text else text


def render_turns(
    turns: Iterable[tuple[str, str]], learned_roles: Collection[str]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the formatted conversation and the UTF-8 byte spans of the texts from `learned_roles`."""
    parts, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{TURN}{escape(role)}{TEXT}"
        body = escape(text)
        start = offset + len(header.encode())
        end = start + len(body.encode())
        if role in learned_roles:
            spans.append((start, end))
        parts.append(f"{header}{body}{END}")
        offset = end + len(END)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse text formatted by `render_turns` back into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def span_overlap_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Return a mask of the tokens that overlap any byte span. Both inputs are sorted, which allows binary search."""
    starts, ends = offsets[:-1], offsets[1:]
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        if start < end:
            mask[
                np.searchsorted(ends, start, "right") : np.searchsorted(
                    starts, end, "left"
                )
            ] = True
    return mask


def chat_tokenizer(definition: str) -> ByteBpe:
    """Build a byte-level tokenizer with the three chat markers appended to its vocabulary."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return ByteBpe(tokenizer.to_str())


def _shared_tokenizer(spark: SparkSession, path: str) -> WorkerSingleton:
    return WorkerSingleton(
        spark, partial(chat_tokenizer, Path(path).read_text(encoding="utf-8"))
    )


def _format_parts(
    rows: Rows, tokenizer: WorkerSingleton, learned_roles: Collection[str]
) -> Rows:
    for (conv_id, part, is_whole), turns in groupby(rows, itemgetter(0, 1, 2)):
        expanded_turns = (
            (role, text) for *_, role, text, n_copies in turns for _ in range(n_copies)
        )
        formatted, spans = render_turns(expanded_turns, learned_roles)
        ids = tokenizer.get().encode(formatted).astype(np.int32)
        yield conv_id, part, formatted, ids, span_overlap_mask(
            tokenizer.get().offsets(ids), spans
        ).tolist(), is_whole


def _turn_order() -> list:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a `part` by its starting byte offset. Duplicates are shuffled as one row with `n_copies`."""
    distinct_turns = turns.groupBy("conv_id", "turn", "role", "text", "size").agg(
        F.sum("size").alias("total_size")
    )
    with_offsets = materialize(
        with_exclusive_prefix_sum(
            distinct_turns, ["conv_id", *_turn_order()], "total_size"
        )
    )
    conv_starts = with_offsets.groupBy("conv_id").agg(
        F.min("before").alias("origin"), F.count("*").alias("n_rows")
    )

    def copies_before_sql(part: str) -> str:
        return f"(least(greatest({part} * {part_bytes} - first, 0), total_size) + size - 1) DIV size"

    parts_sql = f"sequence(first DIV {part_bytes}, (first + total_size - size) DIV {part_bytes})"
    return (
        salted_join(
            with_offsets, materialize(conv_starts), ["conv_id"], "before", size="n_rows"
        )
        .withColumn("first", F.expr("before - origin"))
        .withColumn("part", F.expr(f"explode({parts_sql})"))
        .withColumn(
            "n_copies",
            F.expr(f"{copies_before_sql('(part + 1)')} - {copies_before_sql('part')}"),
        )
        .filter("n_copies > 0")
    )


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    learned_roles: Collection[str] = ("assistant",),
    part_bytes: int = 1 << 19,
) -> DataFrame:
    """Convert rows of `conv_id, turn, role, text` to `conv_id, part, formatted, input_ids, loss_mask, is_whole`.

    The loss mask covers exactly the texts from `learned_roles`. Each conversation produces one row, with `part` 0,
    unless it exceeds `part_bytes`. In that case `is_whole` is false and it is formatted across several tasks;
    concatenating its parts in order gives the full conversation. A part exceeds `part_bytes` by at most its last turn,
    regardless of how the turns are numbered.

    A null role or text is treated as empty, and texts are never truncated. Rows with a null `conv_id` are dropped, and
    rows with a null `turn` sort last. Every remaining row counts as a turn, including duplicates; ties are broken by
    role and text. Other columns are ignored, and empty input produces empty output.
    """
    turns = (
        turns.filter("conv_id IS NOT NULL")
        .selectExpr(
            "CAST(conv_id AS long) AS conv_id",
            "turn",
            "coalesce(role, '') AS role",
            "coalesce(text, '') AS text",
        )
        .withColumn(
            "size",
            F.expr(
                f"octet_length(role) + octet_length(text) + {len(TURN + TEXT + END)}L"
            ),
        )
    )
    sizes = turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.sum("size").alias("n_bytes")
    )
    oversized = materialize(sizes.filter(f"n_bytes > {part_bytes}"))
    joined = salted_join(
        turns, oversized, ["conv_id"], "turn, text", how="left", size="n_turns"
    )
    columns = "conv_id", "part", "is_whole", "role", "text", "n_copies", "turn"
    unsplit = joined.filter("n_turns IS NULL").selectExpr(
        "*", "0 AS part", "1 AS n_copies", "true AS is_whole"
    )
    parts = _split_into_parts(
        joined.filter("n_turns IS NOT NULL"), part_bytes
    ).withColumn("is_whole", F.lit(False))
    repartitioned = repartition_by_keys(
        parts.select(*columns).union(unsplit.select(*columns)), "conv_id", "part"
    )
    return map_partition_rows(
        repartitioned.sortWithinPartitions("conv_id", "part", *_turn_order()).drop(
            "turn"
        ),
        partial(
            _format_parts,
            tokenizer=_shared_tokenizer(turns.sparkSession, tokenizer_path),
            learned_roles=learned_roles,
        ),
        "conv_id long, part long, formatted string, input_ids array<int>, loss_mask array<boolean>, is_whole boolean",
    )


def _decode_parts(rows: Rows, tokenizer: WorkerSingleton) -> Rows:
    for conv_id, part, is_whole, formatted, input_ids, loss_mask in rows:
        turns = parse_turns(formatted)
        boundaries = np.flatnonzero(
            np.diff(loss_mask, prepend=False, append=False)
        ).tolist()
        runs = (
            input_ids[start:end].tolist()
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        loss_text = "".join(unescape(tokenizer.get().decode(run)) for run in runs)
        texts = "".join(f"{role}\n{text}\n" for role, text in turns), loss_text
        if is_whole:
            texts = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        yield conv_id, part, is_whole, len(turns), len(formatted), len(
            loss_text
        ), *texts


def _hash_conversations(rows: Rows) -> Rows:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for (
            _,
            _,
            is_whole,
            part_turns,
            part_chars,
            part_loss_chars,
            transcript,
            loss_text,
        ) in parts:
            turns_hash.update(transcript.encode())
            loss_hash.update(loss_text.encode())
            n_turns += part_turns
            loss_chars += part_loss_chars
            formatted_chars += part_chars
        turns_digest, loss_digest = (
            (transcript, loss_text)
            if is_whole
            else (turns_hash.hexdigest(), loss_hash.hexdigest())
        )
        yield conv_id, n_turns, turns_digest, loss_chars, loss_digest, formatted_chars


def audit_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Compute checksums of the `format_conversations` output for reconciliation against its source.

    `turns_sha256` hashes the role and text of each turn parsed from `formatted`, each followed by a newline.
    `loss_chars` and `loss_sha256` cover the text decoded from the ids that the loss mask selects. Unsplit conversations
    are hashed before the shuffle, so only split ones have their text shuffled; these are hashed one part at a time.

    Rows with a null in any required column are dropped, and duplicate rows are counted every time, so both problems
    show up as mismatches with the source. Other columns are ignored, and empty input produces empty output.
    """
    decoded = map_partition_rows(
        formatted.select(
            "conv_id", "part", "is_whole", "formatted", "input_ids", "loss_mask"
        ).dropna(),
        partial(
            _decode_parts,
            tokenizer=_shared_tokenizer(formatted.sparkSession, tokenizer_path),
        ),
        "conv_id long, part long, is_whole boolean, n_turns long, n_chars long, learned_chars long, "
        "transcript string, learned string",
    )
    return map_partition_rows(
        decoded.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _hash_conversations,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
