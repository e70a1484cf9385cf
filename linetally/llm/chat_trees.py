"""Conversations as token sequences in which shared first turns occur once.

Conversations are sorted by their turns, so that those with the same first turns follow each other, as in
a depth-first walk of a prefix tree. A packed sequence holds every turn of its part of the tree once. Each
turn has the position ids that it would have in its conversation alone, and the intervals of the
sequence that its ancestors take: it may attend to them and to itself, as if nothing else were there.

A turn reads `<|im_start|>role`, a line feed, the text, `<|im_end|>` and a line feed. Control strings in
roles and texts get a backslash after their first character, or one more, and lose it when read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from linetally.llm.text import CHUNK_BYTES, held

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Tokens and conversations after which a new sequence starts; a longer conversation has one of its own.
MOST_TOKENS, MOST_CONVERSATIONS = 1 << 16, 1 << 12

SEQUENCE = """tokens array<int>, positions array<int>,
    turns array<struct<start: int, end: int, learned_start: int, learned_end: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<id: {id}, turns: array<int>>>"""


class Template:
    """Tokens of turns, with a byte-level vocabulary that takes every text without loss."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.add_special_tokens([START, END])
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        control = "|".join(re.escape(t.content[1:]) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.plain, self.escaped = re.compile(rf"<(\\*)({control})"), re.compile(rf"<\\(\\*)({control})")
        self.start, self.end = self.tokenizer.token_to_id(START), [self.tokenizer.token_to_id(END), *self._ids(["\n"])[0]]
        self.heads: dict[str, list[int]] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def escape(self, text: str) -> str:
        return self.plain.sub(r"<\\\1\2", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(r"<\1\2", text)

    def encode(self, turns: list[tuple[str, str]]) -> list[tuple[list[int], list[int]]]:
        """For each (role, text) the tokens up to the text, and those of the text."""
        for role in {r for r, _ in turns} - self.heads.keys():
            line = self.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
            self.heads[role] = [self.start, *self._ids([line + "\n"])[0]]
        return [(self.heads[role], ids) for (role, _), ids in zip(turns, self._ids([self.escape(t) for _, t in turns]), strict=True)]

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def read(self, shown: str) -> tuple[str, str]:
        """Role and text of a turn as formatted."""
        role, text = shown[len(START):-len(END) - 1].split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role))
        return role, self.unescape(text)


class Turn(NamedTuple):
    """A turn in a packed sequence: its number there, its tokens' interval and its ancestors' intervals."""

    number: int
    start: int
    end: int
    position: int
    ancestors: tuple[tuple[int, int], ...]


class Packer:
    """Builds one packed sequence from conversations in order."""

    def __init__(self) -> None:
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], Turn]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the last conversation shares."""
        count = 0
        for (held_turn, _), turn in zip(self.path, turns):
            if held_turn != turn:
                break
            count += 1
        return count

    def add(self, name: object, turns: list[tuple[str, str]], coded: list[tuple[list[int], list[int]]], end: list[int]) -> None:
        """Add a conversation; `coded` holds the tokens of those turns that the last one doesn't share."""
        del self.path[len(turns) - len(coded):]
        for turn, (head, body) in zip(turns[len(self.path):], coded, strict=True):
            last = self.path[-1][1] if self.path else None
            ancestors = self._after(last) if last else ()
            start, learned = len(self.tokens), len(self.tokens) + len(head)
            self.tokens += [*head, *body, *end]
            position = last.position + last.end - last.start if last else 0
            self.positions += range(position, position + len(self.tokens) - start)
            taught = (learned, learned + len(body)) if turn[0] == LEARNED_ROLE else (learned, learned)
            self.path.append((turn, Turn(len(self.turns), start, len(self.tokens), position, ancestors)))
            self.turns.append({"start": start, "end": len(self.tokens), "learned_start": taught[0], "learned_end": taught[1],
                               "ancestors": [{"start": a, "end": b} for a, b in ancestors]})
        self.conversations.append({"id": name, "turns": [t.number for _, t in self.path]})

    @staticmethod
    def _after(last: Turn) -> tuple[tuple[int, int], ...]:
        """The intervals of a turn's ancestors and its own, neighbours joined."""
        if last.ancestors and last.ancestors[-1][1] == last.start:
            return *last.ancestors[:-1], (last.ancestors[-1][0], last.end)
        return *last.ancestors, (last.start, last.end)

    def row(self) -> dict:
        return {"tokens": self.tokens, "positions": self.positions, "turns": self.turns, "conversations": self.conversations}


def packed_conversations(turns: DataFrame, tokenizer_file: str, most_tokens: int = MOST_TOKENS, ranges: int | None = None) -> DataFrame:
    """Packed sequences of all conversations; `turns` has conv_id, turn, role and text.

    Columns: `tokens`; their `positions`; for each of `turns` its interval of tokens, the part of it that
    is learned (an assistant's text, else empty) and the intervals of its `ancestors`; and for each of
    `conversations` its id and the numbers of its turns.

    A conversation's rows are ordered by turn (null first), then role and text, and repeated rows stay; null
    roles and texts are empty. Rows without an id are one conversation. A sequence takes `most_tokens`; what
    follows starts another, which again begins with the turns that its conversations share. The sorted
    conversations are dealt to tasks in `ranges` (else as many as Spark's shuffles have), so a tree with very
    many conversations is spread over tasks and sequences, and its first turns occur once in each. One
    conversation is held whole by a task.
    """
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", said.alias("said")))).alias("said"))
    # Equal first turns have equal hashes; whether turns are equal is then told by their text.
    keyed = grouped.select("conv_id", F.col("said.said").alias("said"), F.transform("said.said", lambda s: F.xxhash64(s)).alias("path"))
    ordered = keyed.repartitionByRange(ranges or int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path", "conv_id").sortWithinPartitions("path", "conv_id").drop("path")
    schema = SEQUENCE.format(id=dict(turns.dtypes)["conv_id"])
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template, now = held(Template, tokenizer_file), Packer()
        for batch in batches:
            for name, said_now in zip(*batch.columns, strict=True):
                own = [(s["role"], s["text"]) for s in said_now.as_py()]
                new = own[now.shared(own):]
                coded = template.encode(new)
                size = sum(len(a) + len(b) + len(template.end) for a, b in coded)
                if now.conversations and (len(now.tokens) + size > most_tokens or len(now.conversations) >= MOST_CONVERSATIONS):
                    yield pa.RecordBatch.from_pylist([now.row()], schema=arrow)
                    coded = template.encode(own[:len(own) - len(new)]) + coded
                    now = Packer()
                now.add(name.as_py(), own, coded, template.end)
        if now.conversations:
            yield pa.RecordBatch.from_pylist([now.row()], schema=arrow)

    return ordered.mapInArrow(run, schema)


def read_conversations(packed: DataFrame, tokenizer_file: str) -> DataFrame:
    """The conversations that packed sequences hold: id, `turns` of role and text, `learned` (the assistants'
    texts, nothing between) and `formatted_chars`, all from the tokens."""
    kind = dict(packed.selectExpr("conversations.id[0] AS id").dtypes)["id"]
    schema = f"conv_id {kind}, turns array<struct<role: string, text: string>>, learned string, formatted_chars long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = held(Template, tokenizer_file)
        for batch in batches:
            for row in range(batch.num_rows):
                tokens, _, turns, conversations = (c[row].as_py() for c in batch.columns)
                shown = [template.decode(tokens[t["start"]:t["end"]]) for t in turns]
                said = [dict(zip(("role", "text"), template.read(s), strict=True)) for s in shown]
                learned = [template.unescape(template.decode(tokens[t["learned_start"]:t["learned_end"]])) for t in turns]
                rows, size = [], 0
                for c in conversations:
                    own = c["turns"]
                    rows.append({"conv_id": c["id"], "turns": [said[i] for i in own], "learned": "".join(learned[i] for i in own),
                                 "formatted_chars": sum(len(shown[i]) for i in own)})
                    size += rows[-1]["formatted_chars"]
                    if size > CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return packed.select("tokens", "positions", "turns", "conversations").mapInArrow(run, schema)
