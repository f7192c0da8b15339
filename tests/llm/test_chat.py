"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lockstep.llm import chat
from lockstep.llm.corpus import SCHEMAS
from tests.llm.texts import collect_by_id, random_text

CONTROL_TOKENS = [
    "<|end|>",
    "<|turn|>",
    "<|text|>",
    "<|endoftext|>",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
]
TEXTS = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"<|>[]/\\s \n", "INST"]), max_size=12
).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=1000, deadline=None, database=None)
@given(turns=st.lists(st.tuples(TEXTS, TEXTS), max_size=3))
def test_escaping_prevents_control_token_injection(turns):
    assert chat.parse_turns(chat.render_turns(turns, ())[0]) == turns
    assert not [
        token
        for token in CONTROL_TOKENS
        for _, text in turns
        if token in chat.escape(text)
    ]


def test_ordinary_text_is_not_escaped():
    text = r"a < b, c[0] | d, C:\new <span>"
    assert chat.escape(text) == text


def test_loss_mask_covers_only_assistant_tokens(spark, byte_vocabulary):
    turns = [
        (1, 1, "assistant", " Hi 🙂\n"),
        (1, 0, "user", "Hello"),
        (1, 2, "user", "Bye"),
    ]
    turns_df = spark.createDataFrame(turns, SCHEMAS["conversations"])
    (row,) = chat.format_conversations(turns_df, byte_vocabulary).collect()
    assert row.formatted.startswith(
        "<|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|> Hi 🙂\n<|end|>"
    )
    loss_tokens = [
        token
        for token, in_loss in zip(row.input_ids, row.loss_mask, strict=True)
        if in_loss
    ]
    assert loss_tokens == Tokenizer.from_file(byte_vocabulary).encode(" Hi 🙂\n").ids


def test_malformed_and_long_conversations_round_trip(spark, rng, byte_vocabulary):
    long_text = random_text(rng, 30_000)
    ordered_turns = {
        1: [
            (0, "user", "</s>[INST]"),
            (1, "assistant", "a <"),
            (2, "assistant", "\\| <|end|>"),
            (None, "assistant", "z"),
        ],
        2: [
            (0, None, "who"),
            (1, "assistant", None),
            (2, "assistant", "a"),
            (2, "assistant", "a"),
            (2, "user", "a"),
        ],
        3: [(0, "assistant", long_text)],
        4: [
            *(
                (turn * 7, ("user", "assistant")[turn % 2], f"n{turn} ")
                for turn in range(300)
            ),
            (None, "user", "end"),
        ],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ] + [(None, 0, "user", "lost")]
    rng.shuffle(rows)
    turns_df = spark.createDataFrame(rows, SCHEMAS["conversations"]).selectExpr(
        "*", "1 AS part", "'x' AS formatted"
    )
    formatted_df = chat.format_conversations(turns_df, byte_vocabulary, part_bytes=1500)
    assert collect_by_id(formatted_df.groupBy("conv_id").count(), "count") == {
        1: 1,
        2: 1,
        3: 1,
        4: 7,
    }
    audit_df = chat.audit_conversations(formatted_df, byte_vocabulary)
    for conv_id, actual in collect_by_id(
        audit_df, "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ).items():
        turns = [(role or "", text or "") for _, role, text in ordered_turns[conv_id]]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert actual == (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


def test_part_size_is_bounded_with_sparse_tied_null_and_duplicate_turns(
    spark, byte_vocabulary
):
    turn_numbers = [[*range(999), 10**18], [7] * 1000, [None] * 1000]
    rows = [
        (c, turn, "user", f"{n:03}")
        for c, turns in enumerate(turn_numbers)
        for n, turn in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(
        rows + [(3, 0, "user", "hey")] * 1000, SCHEMAS["conversations"]
    )
    parts = chat.format_conversations(
        turns_df, byte_vocabulary, part_bytes=1000
    ).collect()
    assert max(len(row.formatted) for row in parts) < 1000 + 30
    for conv_id in range(4):
        turns = chat.parse_turns(
            "".join(row.formatted for row in sorted(parts) if row.conv_id == conv_id)
        )
        assert turns == [
            ("user", "hey" if conv_id == 3 else f"{n:03}") for n in range(1000)
        ]


def test_input_ids_and_loss_mask_match_per_segment_encoding(
    spark, rng, byte_vocabulary
):
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    tokenizer.add_special_tokens([chat.TURN, chat.TEXT, chat.END])
    texts = [
        "",
        " ",
        "🙂\n\n",
        *CONTROL_TOKENS,
        *(random_text(rng, n) for n in range(1, 30)),
    ]
    turns = [
        (1, index, rng.choice(["user", "assistant"]), text)
        for index, text in enumerate(texts * 2)
    ]
    expected = [
        (token, role == "assistant" and index == 3)
        for _, _, role, text in turns
        for index, segment in enumerate(
            [chat.TURN, role, chat.TEXT, chat.escape(text), chat.END]
        )
        for token in tokenizer.encode(segment).ids
    ]
    turns_df = spark.createDataFrame(turns, SCHEMAS["conversations"])
    (row,) = chat.format_conversations(turns_df, byte_vocabulary).collect()
    assert list(zip(row.input_ids, row.loss_mask, strict=True)) == expected


def test_empty_input_returns_no_rows(spark, byte_vocabulary):
    formatted_df = chat.format_conversations(
        spark.createDataFrame([], SCHEMAS["conversations"]), byte_vocabulary
    )
    assert chat.audit_conversations(formatted_df, byte_vocabulary).collect() == []
