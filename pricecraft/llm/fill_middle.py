"""Fill-in-the-middle: move a random span of each document behind the rest of it.

Where a document is cut depends on its number of characters, but texts are
UTF-8 bytes. Texts are therefore cut into chunks wherever a rolling hash of
the last bytes says so, which puts the same cuts into the same content
wherever it stands. Tasks remember a summary of each chunk that they have
seen: its number of characters, and whether a mark stands in it. Copies and
shared passages are thus read once; adding up counts over a document's chunks
locates its cuts, and only the chunk around a cut is decoded.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecraft.llm.texts import map_texts, starts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
# Of a hundred documents, those left as they are; of a hundred others, those with the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

# A chunk ends where the hash of the last HASH_BYTES bytes has CHUNK_BITS zeros: every 1,024 bytes or so.
HASH_BYTES = 32
CHUNK_BITS = 10
BYTE_NUMBERS = np.random.default_rng(0).integers(0, 1 << 32, 256, np.uint32)
HASH_AT_ONCE = 1 << 20
# Bytes of chunks that a task remembers; then it starts afresh.
MEMORY_BYTES = 64 << 20

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """A hash of the last ``HASH_BYTES`` bytes at every position.

    It sums a number for each byte, doubled for every byte that follows, so
    older bytes drop out of its 32 bits, and is built from sums over 1, 2, 4,
    ... bytes.
    """
    rolling = BYTE_NUMBERS[data]
    span = 1
    while span < HASH_BYTES:
        longer = rolling.copy()
        longer[span:] += rolling[:-span] << np.uint32(span)
        rolling, span = longer, 2 * span
    return rolling


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where chunks of ``data`` end, never inside a character."""
    found = [np.zeros(0, np.int64)]
    for start in range(0, len(data), HASH_AT_ONCE):
        warm_up = min(start, HASH_BYTES - 1)
        hashes = rolling_hash(data[start - warm_up : start + HASH_AT_ONCE])[warm_up:]
        # The top bits depend on all of the last bytes.
        found.append(np.flatnonzero(hashes >> np.uint32(32 - CHUNK_BITS) == 0) + start + 1)
    ends = np.concatenate(found)
    ends = ends[ends < len(data)]
    return ends[data[ends] & 0xC0 != 0x80]


class ChunkMemory:
    """Characters in each chunk seen before, and whether a mark stands in it.

    Chunks are found by their content, so different ones are never mistaken for each other.
    """

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, bool]] = {}
        self.size = 0

    def summary(self, chunk: bytes) -> tuple[int, bool]:
        found = self.known.get(chunk)
        if found is None:
            if self.size > MEMORY_BYTES:
                self.known.clear()
                self.size = 0
            # Characters start with any byte but those from 80 to BF.
            found = len(chunk.decode("utf-8", "replace")), any(mark in chunk for mark in MARKS)
            self.known[chunk] = found
            self.size += len(chunk)
        return found


class ChunkedText:
    """A text as chunks with their places in bytes and characters."""

    def __init__(self, text: bytes, ends: np.ndarray, memory: ChunkMemory) -> None:
        self.text = text
        self.bounds = [0, *ends.tolist(), len(text)]
        found = [memory.summary(text[a:b]) for a, b in zip(self.bounds, self.bounds[1:])]
        self.characters = np.cumsum([0] + [n for n, _ in found])
        # A mark may also lie across the end of a chunk.
        self.has_mark = any(marked for _, marked in found) or any(
            mark in text[max(end - 2, 0) : end + 2] for end in self.bounds[1:-1] for mark in MARKS
        )

    def __len__(self) -> int:
        return int(self.characters[-1])

    def byte_of(self, character: int) -> int:
        """Where the character with this number starts."""
        chunk = int(np.searchsorted(self.characters, character, "right")) - 1
        start = self.bounds[chunk]
        if character == self.characters[chunk]:
            return start
        inside = self.text[start : self.bounds[chunk + 1]].decode("utf-8", "replace")
        return start + len(inside[: character - int(self.characters[chunk])].encode())


def _draws(doc_id: int, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Every document with its middle moved to the end, as ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` (the text as it is): about ``plain_percent`` of all documents,
    and those whose text is empty, null or holds a mark. ``n``,
    ``prefix_chars`` and ``middle_chars`` count characters; the last two are
    null for plain ones. All choices follow from ``seed`` and ``doc_id``, so a
    task that runs again repeats them, and rows with the same id are cut by
    the same draws. Rows without a ``doc_id`` are left out; columns other than
    ``doc_id`` and ``text`` are ignored; an empty table gives an empty result.
    """
    memory = ChunkMemory()

    def transform(doc_id: int, text: bytes, ends: np.ndarray) -> tuple:
        chunks = ChunkedText(text, ends, memory)
        n = len(chunks)
        first, second, plain, order = _draws(doc_id, seed)
        if not n or chunks.has_mark or plain % 100 >= 100 - plain_percent:
            return n, "plain", None, None, text
        start, end = sorted((first % (n + 1), second % (n + 1)))
        a, b = chunks.byte_of(start), chunks.byte_of(end)
        prefix, suffix, middle = (mark + part for mark, part in zip(MARKS, (text[:a], text[b:], text[a:b])))
        if order % 100 < suffix_first_percent:
            return n, "spm", start, end - start, suffix + prefix + middle
        return n, "psm", start, end - start, prefix + suffix + middle

    def function(ids: list[int], texts: list[bytes]) -> dict:
        lengths = np.array([len(text) for text in texts])
        starts = starts_of(lengths)
        ends = chunk_ends(np.frombuffer(b"".join(texts), np.uint8))
        low, high = np.searchsorted(ends, starts, "right"), np.searchsorted(ends, starts + lengths, "left")
        rows = [
            transform(doc_id, text, ends[i:j] - start)
            for doc_id, text, i, j, start in zip(ids, texts, low, high, starts)
        ]
        n, form, prefix, middle, output = zip(*rows)
        return {
            "doc_id": ids,
            "n": n,
            "form": form,
            "prefix_chars": pa.array(prefix, pa.int64()),
            "middle_chars": pa.array(middle, pa.int64()),
            "output": pa.array(output, pa.binary()).cast(pa.string()),
        }

    return map_texts(docs, function, SCHEMA)


def original_text(form: Column | str = "form", output: Column | str = "output") -> Column:
    """The text that an output was made from. Marks never occur in a text that was cut."""
    form, output = (F.col(c) if isinstance(c, str) else c for c in (form, output))
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    prefix_first = F.concat(
        F.substr(F.substring_index(head, SUFFIX, 1), F.lit(len(PREFIX) + 1)), middle, F.substring_index(head, SUFFIX, -1)
    )
    suffix_first = F.concat(
        F.substring_index(head, PREFIX, -1), middle, F.substr(F.substring_index(head, PREFIX, 1), F.lit(len(SUFFIX) + 1))
    )
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)
