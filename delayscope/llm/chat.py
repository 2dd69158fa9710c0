"""Format conversations for training, and read them back.

The formatted text marks turns with control strings.  Where a message holds one
itself, it gets a ``~`` after its first character (``<s>`` becomes ``<~s>``,
``<~s>`` becomes ``<~~s>``), so that messages can neither open nor close a turn
and every message can be restored.

Results are tables of parts (conv_id, part, text, generated): the parts of a
conversation in order are its formatted text, and ``generated`` ones are what
the model is trained to write.  Conversations pass through tasks as streams of
turns; none has to fit in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.chat_template import compile_template

CONTROLS = ("[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[/ROLE]")
TEMPLATE = (
    "{% for turn in turns %}"
    "{% if turn.role == 'assistant' %}<s>{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>"
    "{% elif turn.role == 'user' %}[INST]{{ turn.text | escape }}[/INST]"
    "{% else %}[ROLE]{{ turn.role | escape }}[/ROLE]{{ turn.text | escape }}[/ROLE]"
    "{% endif %}{% endfor %}"
)
#: Rows a task hands on at once, and characters at which a part ends.
ROWS = 1024
PART_CHARS = 1 << 16

_SPLIT = re.compile("(" + "|".join(map(re.escape, CONTROLS)) + ")")
_CONTROL = "|".join(f"(?<={re.escape(c[0])})~*{re.escape(c[1:])}" for c in CONTROLS)
_ESCAPE = re.compile(_CONTROL)


def escape(text: str) -> str:
    """The text with its control strings made harmless."""
    return _ESCAPE.sub(lambda m: "~" + m[0], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPE.sub(lambda m: m[0].removeprefix("~"), text)


def _in_turn_order(rows: DataFrame, *order) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == ROWS or size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Parts (conv_id, part, text, generated) of every conversation's formatted text.

    ``conversations`` has conv_id, turn, role and text.  Turns are ordered by
    turn, a null one last, then by role and text; repeated rows are turns of
    their own.  A null role or text is empty.  An empty table gives no parts.
    """
    compile_template(template, {"escape": escape})  # a malformed template fails here, not in a task
    narrow = conversations.select(F.col("conv_id").cast("long"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("generated", pa.bool_())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})

        def parts() -> Iterator[tuple]:
            for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
                part, held, size, before = 0, [], 0, False
                for text, generated in render(turns=({"role": role, "text": said} for _, role, said in turns)):
                    if held and (generated != before or size > PART_CHARS):
                        yield conv_id, part, "".join(held), before
                        part, held, size = part + 1, [], 0
                    held.append(text)
                    size, before = size + len(text), generated
                yield conv_id, part, "".join(held), before

        yield from _batches(parts(), schema)

    ordered = _in_turn_order(narrow, F.asc_nulls_last("turn"), "role", "text").select("conv_id", "role", "text")
    return ordered.mapInArrow(write, "conv_id long, part long, text string, generated boolean")


def turns_of(parts: Iterator[str]) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn in the formatted text of one conversation."""
    opened, role, held = "", "", []
    for part in parts:
        for piece in _SPLIT.split(part):
            if piece not in CONTROLS:
                held.append(piece)
                continue
            text, held = unescape("".join(held)), []
            if not opened:
                opened = piece
            elif piece == "[/ROLE]" and opened == "[ROLE]":
                opened, role = "text", text
            else:
                yield {"[INST]": "user", "<s>": "assistant"}.get(opened, role), text
                opened = ""


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say, read back from their parts.

    conv_id, n_turns, turns_sha256 (role, line end, text, line end of each
    turn), loss_chars and loss_sha256 (of the texts the model is trained to
    write) and formatted_chars.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, parts in groupby(_rows(batches), key=lambda row: row[0]):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                counts = {"turns": 0, "loss": 0, "all": 0}

                def texts() -> Iterator[str]:
                    for _, text, generated in parts:
                        counts["all"] += len(text)
                        if generated:
                            plain = unescape(text)
                            counts["loss"] += len(plain)
                            loss.update(plain.encode())
                        yield text

                for role, text in turns_of(texts()):
                    counts["turns"] += 1
                    turns.update(f"{role}\n{text}\n".encode())
                yield conv_id, counts["turns"], turns.hexdigest(), counts["loss"], loss.hexdigest(), counts["all"]

        yield from _batches(digests(), schema)

    ordered = _in_turn_order(formatted, "part").select("conv_id", "text", "generated")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
