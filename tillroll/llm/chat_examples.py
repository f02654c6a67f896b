"""Training examples from conversations: one example for each assistant turn.

Every assistant turn becomes an example of its own. All turns before it are the context, and only
that reply is trainable. Turns are marked ``<|im_start|>role``, newline, text, ``<|im_end|>``,
newline. Control strings inside a text are escaped, so that a text can never open or close a turn,
and reading an example back gives the very texts that went in.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
EXAMPLES = "conv_id bigint, example bigint, n_turns bigint, text string, loss_from bigint, loss_to bigint"
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_examples bigint"
)
# Characters of example text sent to Spark at a time.
BATCH_CHARS = 4 << 20


def escape(text: str) -> str:
    """Put one backslash more between ``<`` and ``|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of an example as (role, text)."""
    turns = []
    for block in text.split(START)[1:]:
        role, _, body = block.partition("\n")
        turns.append((unescape_role(role), unescape(body[: -len(END)])))
    return turns


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names))


def _batched(rows: Iterator[tuple], schema: pa.Schema, size) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= BATCH_CHARS or len(held) >= 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


def _examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Examples of turns that come conversation by conversation, in order."""
    conv, parts, turns, example, used = None, [], 0, 0, 0
    none_yet = True
    for conv_id, role, text in rows:
        if none_yet or conv_id != conv:
            if turns > used:
                yield conv, example, turns, "".join(parts), None, None
            conv, parts, turns, example, used, none_yet = conv_id, [], 0, 0, 0, False
        head = f"{START}{escape_role(role or '')}\n"
        body = escape(text or "")
        turns += 1
        if role == "assistant":
            before = "".join(parts) + head
            parts = [before, body, END]
            yield conv, example, turns, "".join(parts), len(before), len(before) + len(body)
            example, used = example + 1, turns
        else:
            parts += [head, body, END]
    if turns > used:
        yield conv, example, turns, "".join(parts), None, None


def prefix_target_examples(turns: DataFrame) -> DataFrame:
    """One formatted example for each assistant turn, with all earlier turns as its context.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Returns conv_id, example
    (from 0), n_turns, text, and loss_from and loss_to: the characters of ``text`` to train on.
    Turns after the last reply, or a conversation without one, give a last row whose loss bounds are
    null, so that nothing said is lost. A null text or role counts as empty, rows with the same turn
    number follow each other by role and text, repeated rows are turns of their own, and rows without
    a conv_id form one conversation. Each task holds one conversation's text at a time.
    """
    ship_package(turns.sparkSession)
    schema = pa.schema(
        [("conv_id", pa.int64()), ("example", pa.int64()), ("n_turns", pa.int64()), ("text", pa.string()),
         ("loss_from", pa.int64()), ("loss_to", pa.int64())]
    )

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(_examples(_rows(batches, "conv_id", "role", "text")), schema, lambda r: len(r[3]))

    ordered = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(expand, EXAMPLES)


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    conv, last, out = None, None, None
    loss, loss_chars, chars = hashlib.sha256(), 0, 0

    def summary() -> tuple:
        turns = parse(last[3])
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        return (conv, len(turns), hashlib.sha256(said.encode()).hexdigest(), loss_chars, loss.hexdigest(), chars, out)

    for row in rows:
        if last is None or row[0] != conv:
            if last is not None:
                yield summary()
            conv, loss, loss_chars, chars, out = row[0], hashlib.sha256(), 0, 0, 0
        last = row
        chars += len(row[3])
        if row[4] is not None:
            reply = unescape(row[3][row[4] : row[5]])
            loss.update(reply.encode())
            loss_chars += len(reply)
            out += 1
    if last is not None:
        yield summary()


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read from their text alone.

    ``examples`` comes from prefix_target_examples, whose rows lie together and in order. Returns
    conv_id, n_turns, turns_sha256 (role, newline, text, newline for each turn), loss_chars and
    loss_sha256 over all trainable text, formatted_chars over all examples, and n_examples.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
         ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_examples", pa.int64())]
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("conv_id", "example", "n_turns", "text", "loss_from", "loss_to")
        return _batched(_digests(_rows(batches, *names)), schema, lambda r: 200)

    return examples.mapInArrow(digest, DIGESTS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and report what reading the examples back gives."""
    return read_back(prefix_target_examples(turns))
