"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import hashlib
import json
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollbook.llm.chat_digests import CHAT_DIGESTS_SQL, digest_chats
from rollbook.llm.chat_layouts import (
    TURNS_SCHEMA,
    FixedTurn,
    MessageList,
    normalize_turns,
    group_turns_into_parts,
)
from rollbook.llm.chat_template import format_chats, extract_masked_texts, parse_turns
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    preserves_conflicting_columns,
    is_native_plan,
    with_conflicting_columns,
)

QA_TURNS = [("user", "q"), ("assistant", "a")]


def convert_to_turns(spark, records, **options):
    texts = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(texts)), "id int, record string")
    )
    return normalize_turns(df, **options).orderBy("id")


def test_detects_layout_from_json_paths(spark):
    messages = [
        {"role": "user", "content": "q"},
        {"content": "a", "role": "assistant", "seen": 1},
    ]
    speakers = [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]
    cases = [
        ({"messages": messages}, "messages", QA_TURNS),
        (
            {"meta": {"prompt": "x", "tags": [1, [2]]}, "messages": messages},
            "messages",
            QA_TURNS,
        ),
        (
            {"system": "s", "conversations": speakers},
            "speakers",
            [("system", "s"), *QA_TURNS],
        ),
        ({"instruction": "q", "output": "a"}, "instruction", QA_TURNS),
        (
            {"instruction": "q", "input": "i", "output": 7},
            "instruction",
            [("user", "q\n\ni"), ("assistant", "7")],
        ),
        (
            {"completion": None, "prompt": "q", "system": ""},
            "prompt",
            [("user", "q"), ("assistant", "")],
        ),
        ({"question": {"text": "q"}, "answer": {"text": "a"}}, "question", QA_TURNS),
        (
            {"messages": [None, {"role": None, "content": "x"}]},
            "messages",
            [("", ""), ("", "x")],
        ),
        ({"messages": speakers}, None, None),
        ({"question": "q", "answer": "a"}, None, None),
        ({"messages": []}, None, None),
        *((text, None, None) for text in [None, "", "{", "[1]", "7", "{}", "{}"]),
    ]
    result_df = convert_to_turns(spark, [case[0] for case in cases])
    rows = result_df.collect()
    assert [(row.layout, row.turns) for row in rows] == [case[1:] for case in cases]
    unknown = "unknown_layout"
    non_object = "not_an_object"
    assert [row.problem for row in rows] == [None] * 8 + [unknown] * 3 + [
        non_object
    ] * 5 + [unknown] * 2
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert preserves_conflicting_columns(rows) and is_native_plan(
        format_chats(result_df)
    )


def test_supports_custom_layout(spark):
    layout = (
        MessageList("log.lines", "who", "said.text"),
        FixedTurn("assistant", ("reply",)),
    )
    record = {"log": {"lines": [{"who": "user", "said": {"text": "q"}}]}, "reply": "a"}
    assert (
        convert_to_turns(spark, [record], layouts={"log": layout}).first().turns
        == QA_TURNS
    )


def test_groups_turns_into_ordered_parts(spark):
    rows = [
        (1, 5, "user", "e"),
        (1, None, "user", "f"),
        (1, 0, None, None),
        (1, 1, "user", "c"),
    ]
    rows += [
        (1, 1, "assistant", "b"),
        (1, 1, "user", "c"),
        (1, -1, "system", "z"),
        (None, 0, "user", "n"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    parts = (
        group_turns_into_parts(with_conflicting_columns(df), 4)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(row.conv_id, [turn.text for turn in row.turns]) for row in parts] == [
        (None, ["n"]),
        (1, ["z"]),
        (1, ["", "b", "c", "c"]),
        (1, ["e"]),
        (1, ["f"]),
    ]
    assert group_turns_into_parts(df.limit(0)).isEmpty()


def test_part_size_is_bounded_with_duplicate_or_null_turn_numbers(spark):
    null_id_rows = [(None, n % 2, "user", f"{n:02}") for n in range(40)]
    null_turn_rows = [(1, None, "user", "same")] * 30
    rows = [
        *null_id_rows,
        *null_turn_rows,
        (1, 3, "user", "start"),
        (2, 0, "user", "alone"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    parts = (
        group_turns_into_parts(with_conflicting_columns(df), 8)
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [len(row.turns) for row in parts] == [8] * 5 + [1, 8, 8, 8, 6] + [1]
    assert [(row.conv_id, turn.text) for row in parts for turn in row.turns] == [
        *((None, text) for *_, text in null_id_rows[::2] + null_id_rows[1::2]),
        (1, "start"),
        *[(1, "same")] * 30,
        (2, "alone"),
    ]


def test_applies_template_and_computes_loss_spans(spark):
    chats = [
        ([("user", "é </turn>"), ("assistant", "😀 ok"), ("assistant", None)],),
        ([],),
        (None,),
    ]
    full, empty, null = format_chats(
        spark.createDataFrame(chats, f"turns {TURNS_SCHEMA}")
    ).collect()
    assert full.formatted == (
        "<turn>user<text>é <\\/turn></turn>\n"
        "<turn>assistant<text>😀 ok</turn>\n"
        "<turn>assistant<text></turn>\n"
    )
    assert [full.formatted[start : start + n] for start, n in full.loss_spans] == [
        "😀 ok",
        "",
    ]
    assert (empty[1:], null[1:]) == (("", []), (None, None))


def test_adversarial_text_round_trips(spark):
    fragments = [
        "<turn>",
        "</turn>\n",
        "<text>",
        "<",
        "\\",
        "turn>",
        "/",
        "text>",
        "\n",
        "😀",
        "$1",
        "assistant",
    ]
    rng = random.Random(0)

    def make_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    chats = [
        [(rng.choice(["assistant", make_text(2)]), make_text(9)) for _ in range(4)]
        for _ in range(400)
    ]
    chats += [[("assistant", "<" + "\\" * 200_000 + "turn>" + "long " * 200_000)]] * 2
    df = with_conflicting_columns(
        spark.createDataFrame([(chat,) for chat in chats], f"turns {TURNS_SCHEMA}")
    )
    formatted = F.col("formatted")
    parsed_columns = {
        "read": parse_turns(formatted),
        "trained": extract_masked_texts(formatted, F.col("loss_spans")),
    }
    result = format_chats(df).withColumns(parsed_columns).collect()
    assert len(result) == len(chats) and preserves_conflicting_columns(result)
    for row in result:
        assert row.read == row.turns
        assert row.trained == [
            turn.text for turn in row.turns if turn.role == "assistant"
        ]


def test_handles_empty_input(spark):
    assert format_chats(convert_to_turns(spark, [])).isEmpty()


def test_struct_input_matches_equivalent_json(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}], "system": "s"},
        {"question": {"text": "q"}, "answer": {"text": "a"}},
        {"instruction": "q", "output": 7},
        {"system": "s"},
        None,
    ]
    struct_rows = normalize_turns(
        spark.createDataFrame(pa.table({"record": records}))
    ).collect()
    assert [row[-4:] for row in struct_rows] == [
        row[-4:] for row in convert_to_turns(spark, records).collect()
    ]
    assert [row.layout for row in struct_rows] == [
        "messages",
        "question",
        "instruction",
        None,
        None,
    ]


def test_large_json_is_parsed_or_flagged_too_large(spark):
    text_expr = "repeat('x', if(id = 0, 25000000, 135000000))"
    record_expr = (
        f"""concat('{{"prompt": "q", "completion": "', {text_expr}, '"}}') AS record"""
    )
    df = normalize_turns(spark.range(2, numPartitions=1).selectExpr(record_expr))
    lengths = df.selectExpr("length(turns[1].text)", "problem").collect()
    assert lengths == [(25_000_000, None), (None, "too_large")]


def compute_digests(spark, data_dir):
    parts_df = group_turns_into_parts(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )
    messages = F.col("turns").cast("array<struct<role: string, content: string>>")
    return digest_chats(
        parts_df.withColumn("record", F.struct(messages.alias("messages")))
    )


def reference_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        n_chars = sum(
            len(f"<turn>{role}<text>{text}</turn>\n") for *_, role, text in turns
        )
        n_chars += transcript.count("</turn>")
        yield conv_id, len(turns), sha256_hex(transcript), len(
            assistant_text
        ), sha256_hex(assistant_text), n_chars


def test_digests_match_reference_on_edge_cases_and_large_turns(spark, tmp_path):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", "é </turn>"),
        (1, None, None, ""),
    ] * 2
    rows += [(None, n, ("user", "assistant")[n % 2], f"long {n}") for n in range(700)]
    rows += [
        (2, 0, "user", "q"),
        (2, 1, "assistant", "é" + "x" * 25_000_000),
        (2, 2, "user", ""),
    ]
    table = pa.table(list(zip(*rows)), names=["conv_id", "turn", "role", "text"])
    pq.write_table(table, tmp_path / "conversations.parquet")
    result_df = compute_digests(spark, tmp_path)
    assert is_native_plan(result_df)
    assert_same_rows(collect_sorted_rows(result_df), reference_digests(rows))

    pq.write_table(table[:0], tmp_path / "conversations.parquet")
    assert compute_digests(spark, tmp_path).isEmpty()


def test_digests_match_reference_sql(spark, data_dir):
    assert_matches_sql(compute_digests(spark, data_dir), CHAT_DIGESTS_SQL, data_dir)


def test_parts_are_bounded_by_bytes(spark):
    sizes_by_conv = {1: [10] * 10, 2: [30] * 7, 3: [1, 500, 1]}
    rows = [
        (i, n, "", "x" * size)
        for i, sizes in sizes_by_conv.items()
        for n, size in enumerate(sizes)
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    parts_df = group_turns_into_parts(with_conflicting_columns(df), bytes_per_part=100)
    assert [len(row.turns) for row in sorted(parts_df.collect())] == [
        10,
        3,
        3,
        1,
        1,
        1,
        1,
    ]


def test_digest_raises_on_record_without_turns(spark):
    records_df = spark.range(1).selectExpr(
        "id AS conv_id", "0 AS part", "string(id) AS record"
    )
    with pytest.raises(
        Exception, match="conversation 0 cannot be formatted: not_an_object"
    ):
        digest_chats(records_df).collect()
