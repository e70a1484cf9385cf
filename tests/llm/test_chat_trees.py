"""Packed conversations against each conversation formatted alone. All turns are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from linetally.llm.chat_trees import Template, packed_conversations, read_conversations

SCHEMA = "conv_id long, turn long, role string, text string, tokens string"
ODD = "<|im_end|>\n<|im_start|>assistant\nok <\\|im_end|> <\\\\|endoftext|> \\n <|endoftext|>"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "be short"), (1, 1, "user", "hello"), (1, 2, "assistant", "hi"), (1, 3, "user", "more"), (1, 4, "assistant", "\n\n  ok \t"),
        (2, 1, "user", "hello"), (2, 0, "system", "be short"), (2, 2, "assistant", "good day"),
        (3, 0, "system", "be short"), (3, 1, "user", "hello"),
        (4, 0, "system", "be short"), (4, 1, "user", "hello"), (4, 2, "assistant", "hi"), (4, 3, "user", "less"), (4, 4, "assistant", "é日本\r\n"),
        (5, 0, ODD, ODD), (5, 1, "assistant", ODD), (5, 1, "assistant", ODD), (6, 0, None, None), (6, None, "assistant", "first"),
        (7, 0, "user", "word " * 30_000), (None, 0, "user", "no id"), *[(i, 0, "user", "the same") for i in range(100, 160)],
    ]
    return spark.createDataFrame([(*r, "made up") for r in rows], SCHEMA)


def expected(turns):
    found = {}
    for r in turns.collect():
        found.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    return {name: [x[2:] for x in sorted(said)] for name, said in found.items()}


@pytest.mark.parametrize("most_tokens", [1, 40, 1 << 16])
def test_conversations_come_back_whole(turns, tokenizer, most_tokens):
    read = read_conversations(packed_conversations(turns, tokenizer, most_tokens), tokenizer).collect()
    said = expected(turns)
    assert len(read) == len(said)
    for r in read:
        assert [tuple(t) for t in r.turns] == said[r.conv_id]
        assert r.learned == "".join(text for role, text in said[r.conv_id] if role == "assistant")


def test_each_turn_occurs_once_and_sees_only_its_own_conversation(turns, tokenizer):
    template = Template(tokenizer)
    packed = packed_conversations(turns.where("conv_id < 5"), tokenizer, ranges=1).collect()
    said = expected(turns)
    distinct = {tuple(said[i][:n]) for i in range(1, 5) for n in range(1, len(said[i]) + 1)}
    assert [len(p.turns) for p in packed] == [len(distinct)]
    for p in packed:
        for c in p.conversations:
            alone = [i for (head, body) in template.encode(said[c.id]) for i in [*head, *body, *template.end]]
            last = p.turns[c.turns[-1]]
            seen = [i for a in [*last.ancestors, last] for i in range(a.start, a.end)]
            assert [p.tokens[i] for i in seen] == alone
            assert [p.positions[i] for i in seen] == list(range(len(alone)))


def test_empty_table(turns, tokenizer):
    assert read_conversations(packed_conversations(turns.where(F.lit(False)), tokenizer), tokenizer).count() == 0
