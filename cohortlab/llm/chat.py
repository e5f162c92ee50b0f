"""Conversations as token trees: turns that conversations share at their start come once.

Conversations are sorted by their turns, so those with the same beginning lie together and
a walk along them visits the tree of their turns depth first. A turn that the previous
conversation already had is not written again. Each node has its range of tokens, the
position of its first token in the conversation, and the token ranges of its ancestors:
its tokens attend to those and to earlier ones of their own.

The template writes a turn as ``<|role|>text<|end|>``. Within roles and texts, ``<|`` and
``|>`` get a backslash in between (and one more if they have some), so markers never come
from a text and the original can be restored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cohortlab.llm.tokens import TokenEncoder

END = "<|end|>"
#: A tree is closed when it has so many tokens or conversations; the next one starts anew.
TREE_TOKENS = 32_768
TREE_CONVERSATIONS = 4_096

_RANGE = "struct<start:int,end:int>"
_NODE = f"struct<start:int,end:int,position:int,ancestors:array<{_RANGE}>,loss:{_RANGE}>"

_TURN = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    text = re.sub(r"<(\\*)\|", r"<\1\\|", text)
    return re.sub(r"\|(\\*)>", r"|\1\\>", text)


def restore(text: str) -> str:
    """The inverse of ``escape``."""
    text = re.sub(r"\|(\\*)\\>", r"|\1>", text)
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class _Tree:
    """The tree being written, and the path to its last node."""

    def __init__(self, encoder: TokenEncoder):
        self.encode = encoder.words.encode_ordinary
        self.ids: list[int] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.turns: list[tuple[str, str]] = []
        self.path: list[int] = []

    def add(self, name, turns: list[tuple[str, str]]) -> None:
        shared = 0
        for old, new in zip(self.turns, turns):
            if old != new:
                break
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            self._add_node(role, text)
        self.turns = turns
        self.conversations.append({"id": name, "path": list(self.path)})

    def _add_node(self, role: str, text: str) -> None:
        parent = self.nodes[self.path[-1]] if self.path else None
        ancestors, position = [], 0
        if parent:
            position = parent["position"] + parent["end"] - parent["start"]
            ancestors = [dict(part) for part in parent["ancestors"]]
            if ancestors and ancestors[-1]["end"] == parent["start"]:
                ancestors[-1]["end"] = parent["end"]
            else:
                ancestors.append({"start": parent["start"], "end": parent["end"]})
        start = len(self.ids)
        self.ids += self.encode(f"<|{escape(role)}|>")
        said = len(self.ids)
        self.ids += self.encode(escape(text))
        loss = {"start": said, "end": len(self.ids)} if role == "assistant" else None
        self.ids += self.encode(END)
        self.path.append(len(self.nodes))
        self.nodes.append(
            {"start": start, "end": len(self.ids), "position": position, "ancestors": ancestors, "loss": loss}
        )


def conversation_trees(
    turns: DataFrame,
    tokenizer: str,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    tree_tokens: int = TREE_TOKENS,
) -> DataFrame:
    """One row per tree: ``input_ids``, its ``nodes`` in order, and its ``conversations``.

    A node has its token range ``start`` to ``end``, the ``position`` of its first token, the
    token ranges of its ``ancestors``, and the range under the ``loss`` mask (the text of an
    assistant turn, else null). A conversation is the ``path`` of its nodes.

    Turns are ordered by number, then role and text; repeated rows are turns of their own.
    Null roles and texts count as empty, and rows with a null id are one conversation. A
    conversation is never split, so a tree may exceed ``tree_tokens`` by one; beginnings that
    very many share are written once in each tree. Other columns are ignored.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    said = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    whole = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    order = F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"]))
    ordered = whole.withColumn("order", order).repartitionByRange("order", "id").sortWithinPartitions("order", "id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer)
        tree = _Tree(encoder)
        for batch in batches:
            for name, turns in zip(batch.column(0).to_pylist(), batch.column(1)):
                said = [(turn["role"], turn["text"]) for turn in turns.as_py()]
                full = len(tree.ids) >= tree_tokens or len(tree.conversations) >= TREE_CONVERSATIONS
                if tree.nodes and (full or tree.turns[:1] != said[:1]):
                    yield row(tree)
                    tree = _Tree(encoder)
                tree.add(name, said)
        if tree.conversations:
            yield row(tree)

    def row(tree: _Tree) -> pa.RecordBatch:
        columns = zip(([tree.ids], [tree.nodes], [tree.conversations]), kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in columns], names=names)

    names = ["input_ids", "nodes", "conversations"]
    schema = f"input_ids array<int>, nodes array<{_NODE}>, conversations array<struct<id:{kind},path:array<int>>>"
    kinds = [to_arrow_type(field.dataType) for field in StructType.fromDDL(schema)]
    return ordered.select("id", "turns").mapInArrow(write, schema)


def read_conversations(trees: DataFrame, tokenizer: str, id_col: str = "conv_id") -> DataFrame:
    """What the token trees say, one row per conversation, read along its path.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed for each turn) are of the
    restored turns, ``loss_chars`` and ``loss_sha256`` of all restored text under the loss mask,
    and ``formatted_chars`` is the length of the conversation in the template.
    """
    kind = trees.schema["conversations"].dataType.elementType["id"].dataType

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = TokenEncoder(tokenizer).words.decode
        for batch in batches:
            for tree in batch.to_pylist():
                ids, rows = tree["input_ids"], []
                # Each node is read once, however many conversations share it.
                texts = [decode(ids[node["start"] : node["end"]]) for node in tree["nodes"]]
                losses = [(node["loss"] or {"start": 0, "end": 0}) for node in tree["nodes"]]
                learnable = [restore(decode(ids[loss["start"] : loss["end"]])) for loss in losses]
                for conversation in tree["conversations"]:
                    text = "".join(texts[k] for k in conversation["path"])
                    turns = [(restore(t[1]), restore(t[2])) for t in _TURN.finditer(text)]
                    learnt = "".join(learnable[k] for k in conversation["path"])
                    said = "".join(f"{role}\n{words}\n" for role, words in turns)
                    rows.append(
                        (conversation["id"], len(turns), _digest(said), len(learnt), _digest(learnt), len(text))
                    )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, k) for column, k in zip(zip(*rows), kinds)], names=names
                )

    names = [id_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [to_arrow_type(kind), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return trees.mapInArrow(
        read,
        f"`{id_col}` {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long",
    )


def _digest(text: str) -> str:
    return sha256(text.encode("utf-8", "replace")).hexdigest()
