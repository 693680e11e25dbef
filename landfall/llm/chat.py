"""Training sequences of conversations that share their first turns.

Conversations are formatted with a turn template, encoded, and merged into
prefix trees: a turn that several conversations have in common, with all turns
before it equal too, is emitted once.  Nodes come in depth-first order.  Each
has its own attention intervals, those of its ancestors, and its position ids
continue its parent's, so every conversation is read as if it stood alone.

The conversations are sorted by their turns over the whole cluster, which
brings shared beginnings together, and then packed in that order.  A pack has
a bounded number of ids; a beginning that is shared by more conversations than
fit in one pack is repeated once per pack.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.chunks import tokenizer_chunks

TOKENIZER_FILE = "byte_bpe_50k.json"
PACK_IDS = 32_768
#: Characters encoded together.
BATCH_CHARS = 1_000_000

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that steer a model, of this template and of others in use.
CONTROL = [TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]

_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
_TURNS = re.compile("(?s)" + re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END))

#: A node holds ids ``start`` to ``end`` and sees the ids of ``attends`` before its own.
PACKS = ("ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
         "nodes array<struct<start:int,end:int,attends:array<struct<start:int,end:int>>>>, "
         "conversations array<struct<conv_id:bigint,node:int>>")


def escape(text: str) -> str:
    """Put a backslash into every control string, after its first character."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


class _Pack:
    """One prefix tree while it grows; ``path`` holds the latest conversation's turns and nodes."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.loss: list[np.ndarray] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int, int]] = []  # turn, node, end position
        self.size = 0

    def shared(self, turns: list[tuple[str, str]]) -> int:
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple[str, str]],
            encoded: list[tuple[np.ndarray, np.ndarray]]) -> None:
        del self.path[self.shared(turns):]
        for turn, (ids, loss) in list(zip(turns, encoded))[len(self.path):]:
            attends: list[dict] = []
            for _, node, _ in self.path:
                start, end = self.nodes[node]["start"], self.nodes[node]["end"]
                if attends and attends[-1]["end"] == start:
                    attends[-1]["end"] = end
                else:
                    attends.append({"start": start, "end": end})
            begin = self.path[-1][2] if self.path else 0
            self.path.append((turn, len(self.nodes), begin + len(ids)))
            self.nodes.append({"start": self.size, "end": self.size + len(ids), "attends": attends})
            self.ids.append(ids)
            self.loss.append(loss)
            self.positions.append(np.arange(begin, begin + len(ids), dtype=np.int32))
            self.size += len(ids)
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def row(self) -> dict:
        return {"ids": np.concatenate(self.ids), "position_ids": np.concatenate(self.positions),
                "loss_mask": np.concatenate(self.loss), "nodes": self.nodes,
                "conversations": self.conversations}


def pack_conversations(turns: DataFrame, tokenizer_path: str, conv_col: str = "conv_id",
                       turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                       pack_ids: int = PACK_IDS) -> DataFrame:
    """One row per pack: ``ids, position_ids, loss_mask, nodes, conversations``.

    ``turns`` has a row per turn; ``tokenizer_path`` is a byte-level
    ``tokenizers`` file.  The loss mask covers the texts of assistant turns,
    without the template around them.  ``conversations`` names the last node
    of each; its ids are those the node attends to and the node's own.

    Null roles and texts count as empty.  Every row is a turn: rows without a
    turn number come first, equal numbers are ordered by role and text, and
    repeated rows stay.  Turns without a conversation id form one
    conversation.  A conversation longer than a pack has a pack of its own.
    Other columns are not read; an empty table gives no packs.
    """
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv_id"),
        F.struct(F.col(turn_col).cast("long").alias("turn"),
                 F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                 F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("turn"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")) \
        .withColumn("order", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))) \
        .repartitionByRange("order", "conv_id").sortWithinPartitions("order", "conv_id")

    def encode(conversations: list[list[tuple[str, str]]]) -> list[list[tuple]]:
        parts = [part for turns in conversations for role, text in turns
                 for part in (TURN + escape(role) + TEXT, escape(text), END)]
        ids, bounds = tokenizer_chunks(tokenizer_path).flat_ids(pa.array(parts, pa.large_string()))
        result, at = [], 0
        for turns in conversations:
            result.append([])
            for role, _ in turns:
                start, text, end, stop = bounds[at:at + 4]
                loss = np.zeros(stop - start, dtype=bool)
                loss[text - start:end - start] = role == "assistant"
                result[-1].append((ids[start:stop], loss))
                at += 3
        return result

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = _Pack()

        def groups() -> Iterator[list[tuple[int | None, list[tuple[str, str]]]]]:
            held, chars = [], 0
            for batch in batches:
                for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                    turns = [(t["role"], t["text"]) for t in turns.as_py()]
                    held.append((conv_id, turns))
                    chars += sum(len(text) for _, text in turns)
                    if chars > BATCH_CHARS:
                        yield held
                        held, chars = [], 0
            if held:
                yield held

        for group in groups():
            for (conv_id, turns), encoded in zip(group, encode([turns for _, turns in group])):
                new = sum(len(ids) for ids, _ in encoded[pack.shared(turns):])
                if pack.size and pack.size + new > pack_ids:
                    yield pa.RecordBatch.from_pylist([pack.row()], schema=_ARROW_PACKS)
                    pack = _Pack()
                pack.add(conv_id, turns, encoded)
        if pack.size:
            yield pa.RecordBatch.from_pylist([pack.row()], schema=_ARROW_PACKS)

    return whole.select("conv_id", "turns").mapInArrow(merge, PACKS)


_INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_ARROW_PACKS = pa.schema([
    ("ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())),
    ("loss_mask", pa.list_(pa.bool_())),
    ("nodes", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                  ("attends", pa.list_(_INTERVAL))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])))])


def read_back(packs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``conv_id, formatted, turns, loss_text``: every conversation as its pack holds it.

    ``turns`` are the roles and texts parsed from the decoded ids, and
    ``loss_text`` is what the loss mask covers, both unescaped.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        decode = Tokenizer.from_file(tokenizer_path).decode
        for batch in batches:
            for i in range(batch.num_rows):
                ids, loss = (np.asarray(batch.column(c)[i].values) if c == "ids" else
                             batch.column(c)[i].values.to_numpy(zero_copy_only=False)
                             for c in ("ids", "loss_mask"))
                nodes, rows = batch.column("nodes")[i].as_py(), []
                for conv in batch.column("conversations")[i].as_py():
                    node = nodes[conv["node"]]
                    own = np.concatenate([np.arange(x["start"], x["end"])
                                          for x in [*node["attends"], node]])
                    text = decode(ids[own].tolist(), skip_special_tokens=False)
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], loss[own], [0]])))
                    spans = [decode(ids[own[a:b]].tolist(), skip_special_tokens=False)
                             for a, b in zip(edges[::2], edges[1::2])]
                    rows.append({"conv_id": conv["conv_id"], "formatted": text,
                                 "turns": [{"role": unescape(r), "text": unescape(t)}
                                           for r, t in _TURNS.findall(text)],
                                 "loss_text": "".join(map(unescape, spans))})
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    arrow = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                       ("turns", pa.list_(turn)), ("loss_text", pa.string())])
    return packs.mapInArrow(read, "conv_id long, formatted string, "
                            "turns array<struct<role:string,text:string>>, loss_text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Pack all conversations and report each as it reads back from the packs."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(pack_conversations(turns, path), path).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
