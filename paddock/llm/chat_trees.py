"""Chat formatting: conversations that begin alike share their first turns.

Each turn reads ``<|im_start|>role``, a line end, the text and ``<|im_end|>`` with a line end.
Conversations sorted by their turns are the leaves of a prefix tree in depth-first order, so
a turn is written only where a conversation leaves the one before it.  The tokens of a pack
follow each other without padding; every token has the position it would have in its own
conversation, and every segment names the intervals of its ancestors, which are all it may
attend to besides itself.

A pack closes after ``PACK_TOKENS`` or ``PACK_CONVERSATIONS``, whichever comes first: conversations
that repeat others add no tokens.  Turns shared across packs are written once in each, which
lets a first turn that starts a third of all conversations spread over many tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACK_TOKENS = 1 << 16
PACK_CONVERSATIONS = 1 << 12
READ_CHARS = 1 << 22  # characters read back from a pack before they are passed on
ASSISTANT = "assistant"
_START, _END = "<|im_start|>", "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
PACK_SCHEMA = ("tokens array<int>, positions array<int>, loss array<struct<start:int,end:int>>, "
               "segments array<struct<start:int,end:int,parent:int,attends:array<struct<start:int,end:int>>>>, "
               "conversations array<struct<conversation:bigint,segment:int>>")


def escape(text: str) -> str:
    """Takes ``<|`` out of a text: one more backslash goes between every ``<`` and ``|`` that only backslashes part."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unrole(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class _Pack:
    """Tokens of one pack and the branch from the root to the turn written last."""

    def __init__(self):
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.loss: list[dict] = []
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.branch: list[tuple[tuple[str, str], int]] = []

    def add(self, conversation: int, turns: list[tuple[str, str]], encode) -> None:
        shared = 0
        while shared < min(len(turns), len(self.branch)) and self.branch[shared][0] == turns[shared]:
            shared += 1
        del self.branch[shared:]
        for turn in turns[shared:]:
            self._write(turn, encode(turn))
        self.conversations.append({"conversation": conversation, "segment": self.branch[-1][1]})

    def _write(self, turn: tuple[str, str], parts: tuple[list[int], list[int], list[int]]) -> None:
        parent = self.branch[-1][1] if self.branch else -1
        attends: list[dict] = []
        for _, segment in self.branch:
            start, end = self.segments[segment]["start"], self.segments[segment]["end"]
            if attends and attends[-1]["end"] == start:
                attends[-1]["end"] = end
            else:
                attends.append({"start": start, "end": end})
        head, body, tail = parts
        start, depth = len(self.tokens), sum(a["end"] - a["start"] for a in attends)
        self.tokens += [*head, *body, *tail]
        self.positions += range(depth, depth + len(self.tokens) - start)
        if turn[0] == ASSISTANT:
            self.loss.append({"start": start + len(head), "end": start + len(head) + len(body)})
        self.segments.append({"start": start, "end": len(self.tokens), "parent": parent, "attends": attends})
        self.branch.append((turn, len(self.segments) - 1))

    def row(self) -> pa.RecordBatch:
        segment = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("attends", pa.list_(_SPAN))])
        leaf = pa.struct([("conversation", pa.int64()), ("segment", pa.int32())])
        return pa.RecordBatch.from_arrays(
            [pa.array([self.tokens], pa.list_(pa.int32())), pa.array([self.positions], pa.list_(pa.int32())),
             pa.array([self.loss], pa.list_(_SPAN)), pa.array([self.segments], pa.list_(segment)),
             pa.array([self.conversations], pa.list_(leaf))], ["tokens", "positions", "loss", "segments", "conversations"])


def _write_packs(tokenizer_file: str, pack_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)

        def encode(turn: tuple[str, str]) -> tuple[list[int], list[int], list[int]]:
            parts = [f"{_START}{_role(turn[0])}\n", escape(turn[1]), _END]
            return tuple(e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False))

        pack = _Pack()
        for batch in batches:
            for conversation, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if len(pack.tokens) >= pack_tokens or len(pack.conversations) >= PACK_CONVERSATIONS:
                    yield pack.row()
                    pack = _Pack()
                pack.add(conversation, [(t["role"], t["text"]) for t in turns], encode)
        if pack.conversations:
            yield pack.row()
    return run


def format_conversations(rows: DataFrame, tokenizer_file: str, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """Packs of token ids, a row each: ``tokens, positions, loss, segments, conversations``.

    ``loss`` holds the intervals of assistant texts, ``segments`` one entry per written turn and ``conversations``
    the last segment of every conversation.  Turns go by number, equal numbers by role and text; repeated rows are
    repeated turns.  NULL roles and texts are empty.  Control strings inside texts are escaped.  An empty table gives no packs.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    whole = rows.groupBy(F.col(id_col).cast("bigint").alias("conversation")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    whole = whole.repartitionByRange("path", "conversation").sortWithinPartitions("path", "conversation")
    turns = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return whole.select("conversation", turns.alias("turns")).mapInArrow(_write_packs(tokenizer_file, pack_tokens), PACK_SCHEMA)


def _conversation_rows(read: list[tuple]) -> pa.RecordBatch:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    conversation, turns, learned_text, formatted = zip(*read, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(conversation, pa.int64()), pa.array(turns, pa.list_(turn)), pa.array(learned_text), pa.array(formatted)],
        ["conversation", "turns", "loss_text", "formatted"])


def _read_packs(tokenizer_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        decode = lambda ids: tokenizer.decode(ids, skip_special_tokens=False)
        for batch in batches:
            for row in range(batch.num_rows):
                tokens, _, loss, segments, conversations = (batch.column(i)[row].as_py() for i in range(5))
                texts = [decode(tokens[s["start"]:s["end"]]) for s in segments]
                learned = {}
                for span in loss:
                    learned[span["start"]] = unescape(decode(tokens[span["start"]:span["end"]]))
                starts = sorted(learned)
                by_segment, at = [], 0
                for s in segments:
                    by_segment.append("")
                    while at < len(starts) and starts[at] < s["end"]:
                        by_segment[-1] += learned[starts[at]]
                        at += 1
                out, chars = [], 0
                for c in conversations:
                    branch, segment = [], c["segment"]
                    while segment >= 0:
                        branch.append(segment)
                        segment = segments[segment]["parent"]
                    text = "".join(texts[i] for i in reversed(branch))
                    turns = [{"role": _unrole(role), "text": unescape(body)} for role, body in _TURN.findall(text)]
                    out.append((c["conversation"], turns, "".join(by_segment[i] for i in reversed(branch)), text))
                    chars += len(text)
                    if chars >= READ_CHARS:
                        yield _conversation_rows(out)
                        out, chars = [], 0
                if out:
                    yield _conversation_rows(out)
    return run


def read_conversations(packs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Conversations read back from packs: ``conversation, turns, loss_text, formatted``.

    ``loss_text`` is what the loss intervals cover, without escapes, and ``formatted`` the conversation as a model reads it.
    """
    return packs.mapInArrow(
        _read_packs(tokenizer_file), "conversation bigint, turns array<struct<role:string,text:string>>, loss_text string, formatted string")
