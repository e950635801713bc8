"""Conversations as token ids with a loss mask.

A turn becomes ``<|turn|>role<|text|>text<|end|>``.  The three marks are ids
beyond the vocabulary, spliced between segments that are encoded on their own,
so no text can produce them.  Control strings that occur in a role or text get
a backslash after their first character, which reading back removes.  The loss
mask covers the assistant's texts: it is the running sum of +1 where such a
text begins and -1 where it ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = ("<|turn|>", "<|text|>", "<|end|>")

# Starts of control strings: <|name|>, <s>, </s>, [INST] and [/INST].
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return _CONTROL.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def format_conversations(
    conversations: DataFrame, tokenizer: str, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", loss_role: str = "assistant",
) -> DataFrame:
    """Each turn as ids: ``conv_id, turn, role, input_ids, loss_mask``.

    A conversation's ids are those of its turns in order (NULL first; rows that
    repeat a turn by role and ids).  ``tokenizer`` is a byte-level vocabulary, which
    keeps every character.  NULL roles and texts count as empty.
    """
    rows = conversations.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    kinds = dict(rows.dtypes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(tokenizer)
        turn, middle, end = range(own.get_vocab_size(), own.get_vocab_size() + 3)
        for batch in batches:
            roles, texts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            heads = {r: own.encode(escape(r), add_special_tokens=False).ids for r in set(roles)}
            bodies = own.encode_batch_fast([escape(t) for t in texts], add_special_tokens=False)
            ids, masks = [], []
            for role, body in zip(roles, bodies):
                head = [turn, *heads[role], middle]
                edge = np.zeros(len(head) + len(body.ids) + 2, np.int8)
                if role == loss_role:
                    edge[len(head)] += 1
                    edge[len(head) + len(body.ids)] -= 1
                ids.append([*head, *body.ids, end])
                masks.append(np.cumsum(edge, dtype=np.int8)[:-1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.int8()))],
                ["conv_id", "turn", "role", "input_ids", "loss_mask"],
            )

    return rows.mapInArrow(
        encode, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, input_ids array<int>, loss_mask array<tinyint>"
    )


def read_turns(ids: np.ndarray, mask: np.ndarray, tokenizer) -> tuple[str, str, str, int]:
    """Role, text, text under the mask and the formatted length of one turn."""
    first = tokenizer.get_vocab_size()
    middle = int(np.flatnonzero(ids == first + 1)[0])
    role, text, loss = (
        tokenizer.decode(part.tolist(), skip_special_tokens=False) for part in (ids[1:middle], ids[middle + 1 : -1], ids[mask > 0])
    )
    return unescape(role), unescape(text), unescape(loss), sum(map(len, MARKS)) + len(role) + len(text)


def conversation_digests(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read formatted conversations back and digest them.

    Returns ``conv_id, n_turns, turns_sha256`` (of role, newline, text and
    newline of each turn), ``loss_chars, loss_sha256`` (of all text under the
    loss mask) and ``formatted_chars``.  Turns stream through in order, so a
    conversation of any length takes the memory of one batch.
    """
    tasks = int(formatted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = dict(formatted.dtypes)["conv_id"]
    ordered = formatted.repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "turn", "role", "input_ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(tokenizer)
        here, state = None, None

        def row() -> dict:
            return {"conv_id": here, "n_turns": state[0], "turns_sha256": state[1].hexdigest(), "loss_chars": state[2],
                    "loss_sha256": state[3].hexdigest(), "formatted_chars": state[4]}

        for batch in batches:
            done = []
            convs, ids, masks = batch.column(0).to_pylist(), batch.column(3), batch.column(4)
            for i, conv in enumerate(convs):
                if state is None or conv != here:
                    if state is not None:
                        done.append(row())
                    here, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, loss, size = read_turns(ids[i].values.to_numpy(), masks[i].values.to_numpy(), own)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += size
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([row()], schema=schema)

    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([
        ("conv_id", to_arrow_type(formatted.schema["conv_id"].dataType)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])
    return ordered.mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
