"""Formatting conversations as training text with a loss mask, and reading them back.

Rows are sorted by conversation and turn across the cluster. Each Arrow batch is then
assembled as one byte buffer: the lengths of all headers, contents and footers give the
offsets at which they are copied. A conversation that continues in another batch or task
becomes several parts, so that no conversation has to fit into one row or one task.

A turn is written as ``<|im_start|>role``, a newline, the text and ``<|im_end|>``. Control
strings inside texts, those of other common templates included, are broken up by an escape
that ``unescape`` undoes.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.tables import by_size

TURN_START, TURN_FOOT = "<|im_start|>", "<|im_end|>\n"

#: Strings that tokenizers of common chat models read as control tokens.
CONTROL_STRINGS = (
    "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|begin_of_text|>", "<|end_of_text|>", "<|start_header_id|>",
    "<|end_header_id|>", "<|eot_id|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]",
)

# A control string gets \| after its first character; a backslash is doubled, a newline in a role becomes \n.
_ESCAPED = re.compile(r"\\(.)", re.S)
_MEANING = {"\\": "\\", "|": "", "n": "\n"}

#: Rows are assembled together up to about this many bytes.
ASSEMBLE_BYTES = 4 << 20

FORMATTED = "conv_id bigint, part bigint, text string, loss_start array<bigint>, loss_end array<bigint>"
DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def escape(texts: pa.Array) -> pa.Array:
    """The texts without any whole control string."""
    texts = pc.replace_substring(texts, "\\", "\\\\")
    for first in sorted({c[0] for c in CONTROL_STRINGS}):
        rests = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS if c[0] == first)
        texts = pc.replace_substring_regex(texts, f"{re.escape(first)}({rests})", f"{first}\\\\|\\1")
    return texts


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _MEANING[m[1]], text)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and the length of each."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def _chars(texts: pa.Array) -> np.ndarray:
    return pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)


def assemble(conv_ids: pa.Array, roles: pa.Array, texts: pa.Array, part: int) -> pa.RecordBatch:
    """Sorted turns as one formatted part per conversation, numbered from ``part``."""
    roles, texts = pc.replace_substring(escape(roles), "\n", "\\n"), escape(texts)
    headers = pc.binary_join_element_wise(TURN_START, roles, "\n", "")
    segments = [_bytes_of(x) for x in (headers, texts, pa.array([TURN_FOOT] * len(texts)))]

    # Header, content and footer of each turn lie one after the other.
    lengths = np.stack([each for _, each in segments], axis=1)
    starts = (np.cumsum(lengths) - lengths.ravel()).reshape(lengths.shape)
    buffer = np.empty(int(lengths.sum()), np.uint8)
    for k, (data, each) in enumerate(segments):
        shift = starts[:, k] - (np.cumsum(each) - each)
        buffer[np.arange(len(data)) + np.repeat(shift, each)] = data

    known = conv_ids.fill_null(0).to_numpy(zero_copy_only=False)
    missing = conv_ids.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.r_[True, (known[1:] != known[:-1]) | (missing[1:] != missing[:-1])])
    offsets = np.r_[starts[first, 0], len(buffer)].astype(np.int64)
    formatted = pa.Array.from_buffers(
        pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(buffer)]
    )

    # The loss mask counts code points from the start of the part.
    head_chars, text_chars = _chars(headers), _chars(texts)
    turn_chars = head_chars + text_chars + len(TURN_FOOT)
    before = np.cumsum(turn_chars) - turn_chars
    begin = before - np.repeat(before[first], np.diff(np.r_[first, len(known)])) + head_chars
    learned = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
    bounds = pa.array(np.r_[0, np.cumsum(np.add.reduceat(learned.astype(np.int32), first))].astype(np.int32))
    spans = [pa.ListArray.from_arrays(bounds, pa.array(x[learned])) for x in (begin, begin + text_chars)]
    parts = pa.array(np.arange(part, part + len(first)))
    return pa.RecordBatch.from_arrays(
        [conv_ids.take(pa.array(first)), parts, formatted.cast(pa.string()), *spans],
        names=["conv_id", "part", "text", "loss_start", "loss_end"],
    )


def _format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId() << 40  # the partitions are in order, too
    for batch in by_size(batches, "text", ASSEMBLE_BYTES):
        yield (made := assemble(batch.column("conv_id"), batch.column("role"), batch.column("text"), part))
        part += made.num_rows


def format_chats(conversations: DataFrame) -> DataFrame:
    """Formatted conversations: ``conv_id, part, text, loss_start, loss_end``.

    The parts of a conversation on end, in the order of ``part``, are its text. The loss
    mask is a list of spans in code points of the part, one for each assistant text.
    A NULL role or text counts as empty, and rows with a NULL ``conv_id`` are one
    conversation. Turns are ordered by ``turn`` (NULL first), then by role and text;
    repeated rows stay; columns other than these four are ignored.
    """
    text, role = F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role")
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
    order = ["conv_id", "turn", "role", "text"]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_format_partition, FORMATTED)


def turns_of(part: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn in a formatted part, as they were before formatting."""
    for turn in part.split(TURN_START)[1:]:
        role, _, content = turn.partition("\n")
        yield unescape(role), unescape(content.removesuffix(TURN_FOOT))


def _digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; of each, only the running digests are held."""
    rows = ((batch, i) for batch in batches for i in range(batch.num_rows))
    for conv_id, parts in itertools.groupby(rows, lambda at: at[0]["conv_id"][at[1]].as_py()):
        turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for batch, i in parts:
            text = batch["text"][i].as_py()
            chars += len(text)
            for role, content in turns_of(text):
                turns.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            for start, end in zip(batch["loss_start"][i].as_py(), batch["loss_end"][i].as_py(), strict=True):
                learned = unescape(text[start:end])
                loss.update(learned.encode())
                loss_chars += len(learned)
        row = [conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)],
            names=[field.split()[0] for field in DIGESTS.split(", ")],
        )


def digest_chats(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from its formatted parts.

    ``turns_sha256`` covers the role, a newline, the text and a newline of each turn, and
    ``loss_sha256`` the unescaped text under the loss mask. A digest needs the parts in
    order, so one task reads all parts of a conversation, one at a time.
    """
    parts = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.mapInArrow(_digest_partition, DIGESTS)
