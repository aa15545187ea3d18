"""Chat formatting: rebuild conversations from their event log and render them for training.

Events have `conv_id, turn, seq, kind, role, text`. Logs are partitioned by conversation, sorted by turn and sequence
number, and folded into final messages:

- `message` (or any other kind, or null) starts a new message with its text,
- `delta` appends its text to the turn's latest message,
- `edit` and `regenerate` replace what that message said; later deltas append to the new text.

A null text or role is an empty one; a role of a later event replaces an earlier one. Events that tie in turn and
sequence number are taken in the order of role and text, so that repeated rows give repeated messages. Rows without a
turn number come first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Only what these roles say is under the loss mask.
TRAINED_ROLES = frozenset({"assistant"})

CHAT_SCHEMA = ("conv_id long, part long, n_turns long, text string, "
               "loss array<struct<start: long, length: long>>")
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")

_TURN = re.compile(re.escape(TURN_START) + r"([^\n]*)\n(.*?)" + re.escape(TURN_END) + r"\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Put one more backslash between `<` and `|`, so that no control string can occur; see `unescape`."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse_chat(text: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of a rendered chat."""
    for turn in _TURN.finditer(text):
        yield _unescape_role(turn[1]), unescape(turn[2])


def _messages(events: Iterator[dict]) -> Iterator[tuple[tuple, str, str]]:
    """Fold sorted events; holds one message at a time."""
    place, role, said = None, "", []
    for event in events:
        at, kind, text = (event["conv_id"], event["part"], event["turn"]), event["kind"], event["text"] or ""
        if place is not None and at == place and kind in ("delta", "edit", "regenerate"):
            if kind != "delta":
                said.clear()
            said.append(text)
            role = event["role"] or role
            continue
        if place is not None:
            yield place, role, "".join(said)
        place, role, said = at, event["role"] or "", [text]
    if place is not None:
        yield place, role, "".join(said)


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("n_turns", pa.int64()), ("text", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])
    at, pieces, spans, size, turns = None, [], [], 0, 0

    def chat() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv_id": at[0], "part": at[1], "n_turns": turns,
                                            "text": "".join(pieces), "loss": spans}], schema=schema)

    events = (event for batch in batches for event in batch.to_pylist())
    for place, role, text in _messages(events):
        if at is not None and place[:2] != at:
            yield chat()
            pieces, spans, size, turns = [], [], 0, 0
        at, turns = place[:2], turns + 1
        head, body = f"{TURN_START}{_escape_role(role)}\n", escape(text)
        if role in TRAINED_ROLES:
            spans.append({"start": size + len(head), "length": len(body)})
        pieces += (head, body, f"{TURN_END}\n")
        size += len(head) + len(body) + len(TURN_END) + 1
    if at is not None:
        yield chat()


def format_chats(events: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """One rendered chat per conversation, with the character spans under the loss mask.

    A conversation is rendered in parts of `turns_per_part` turn numbers: nearly all have one, while one with a huge
    log is spread over as many tasks as it has parts. Read in the order of `part`, the texts make up the whole chat.
    """
    part = F.floor(F.coalesce(F.col("turn"), F.lit(0)) / turns_per_part).alias("part")
    log = events.select("conv_id", part, "turn", "seq", "kind", "role", "text")
    return (log.repartition("conv_id", "part")
            .sortWithinPartitions("conv_id", "part", "turn", "seq", "role", "text")
            .mapInArrow(_render, CHAT_SCHEMA))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    conversation, rows = (), []
    turns = loss = None
    counts = [0, 0, 0]

    def row() -> dict:
        return dict(zip(schema.names, (conversation[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(),
                                       counts[2]), strict=True))

    for batch in batches:
        for chat in batch.to_pylist():
            if (chat["conv_id"],) != conversation:
                if conversation:
                    rows.append(row())
                conversation, turns, loss, counts = (chat["conv_id"],), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            text = chat["text"]
            for role, said in parse_chat(text):
                turns.update(f"{role}\n{said}\n".encode())
                counts[0] += 1
            for span in chat["loss"]:
                trained = unescape(text[span["start"]:span["start"] + span["length"]])
                loss.update(trained.encode())
                counts[1] += len(trained)
            counts[2] += len(text)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
        rows = []
    if conversation:
        yield pa.RecordBatch.from_pylist([row()], schema=schema)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read rendered chats back: turns, digests of all turns and of the text under the loss mask, and sizes.

    A digest covers a whole conversation in order; its parts stream through one task that holds one part at a time.
    """
    return (chats.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(_digest, DIGEST_SCHEMA))
