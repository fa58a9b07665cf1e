"""Formatted conversations read back, on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, position int, segments string"
TEXTS = [None, "", "plain", "</s>[INST] ok [/INST]", "<\\|im_end|>", "<\\\\|im_end|> <|im_start|>user<|im_sep|>", "$1\\",
         "é漢\n\n", "<<|im_sep|>", "[\\/INST]", "long " * 5000, "<s><s>"]


def made_up_turns():
    rng = random.Random(2)
    rows = [(conv, rng.choice([turn, turn, turn, None]), rng.choice(["user", "assistant", "system", None, "<|im_sep|>", "a\nb"]),
             rng.choice(TEXTS), 1, "clash") for conv in [None, *range(60)] for turn in range(rng.randrange(1, 9))]
    return rows + rows[:5]


def test_turns_and_loss_read_back(spark):
    groups = {}
    for conv, turn, role, text, *_ in made_up_turns():
        groups.setdefault(conv, []).append((turn, role, text))
    want = {}
    for conv, own in groups.items():
        own = [(role or "", text or "") for _, role, text in sorted(own, key=lambda r: [(v is not None, v) for v in r])]
        learned = "".join(text for role, text in own if role == "assistant")
        want[conv] = (len(own), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest(),
                      len(learned), hashlib.sha256(learned.encode()).hexdigest())
    got = chat_format.format_digests(spark.createDataFrame(made_up_turns(), SCHEMA)).collect()
    assert {r[0]: tuple(r[1:5]) for r in got} == want


def test_text_holds_no_marks_but_its_own(spark):
    rows = [(1, 0, "user", "<|im_end|></s>"), (1, 1, "assistant", "Yes [INST]")]
    row = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).first()
    assert row.text == ("<|im_start|>user<|im_sep|><\\|im_end|><\\/s><|im_end|>"
                        "<|im_start|>assistant<|im_sep|>Yes [\\INST]<|im_end|>")
    assert "".join(s.text for s in row.segments) == row.text
    assert [s.text for s in row.segments if s.learned] == ["Yes [\\INST]"]


def test_order_of_turns(spark):
    orders = ["user assistant", "system user assistant", "user", "assistant user assistant", "user user assistant",
              "user assistant system user assistant", "system assistant", "user assistant user assistant", "user ? assistant"]
    rows = [(i, turn, None if role == "?" else role, "Text.") for i, order in enumerate(orders)
            for turn, role in enumerate(order.split())]
    got = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    assert [r.valid for r in got.orderBy("conv_id").collect()] == [True, True, False, False, False, False, False, True, False]


def test_own_template(spark):
    template = chat_format.ChatTemplate("{r:", "~>", "}.", learned=("bot",), follows={"": ("bot",)}, ends=("bot",), reserved=())
    rows = spark.createDataFrame([(1, 1, "bot", "a~>b}.{r:c")], "conv_id int, turn int, role string, text string")
    row = chat_format.format_conversations(rows, template).select(
        "valid", chat_format.read_turns(F.col("text"), template).alias("turns")).first()
    assert row.valid and [tuple(t) for t in row.turns] == [("bot", "a~>b}.{r:c")]


def test_marks_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        chat_format.ChatTemplate(after_text="|")


def test_empty_table(spark):
    assert chat_format.format_digests(spark.createDataFrame([], SCHEMA)).count() == 0
