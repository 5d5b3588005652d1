"""Packing of tokenized documents into sequences of a fixed length.

How full sequences can get depends only on how many pieces there are of each
length, at most as many numbers as a sequence has tokens. That histogram is
all the planning sees. The plan is a list of ranges over the pieces of one
length, and every piece finds its place by its rank among pieces of its
length, in parallel.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecraft.llm.texts import map_texts
from pricecraft.llm.tokens import ID_BYTES, word_encoder

CAPACITY = 4096
END_ID = 1
# Pricing steps of the linear program; more of them leave fewer pieces to best-fit.
PRICING_STEPS = 200
# Pieces of one length are ranked in parts of about this many.
RANK_ROWS = 1 << 18


def token_pieces(
    docs: DataFrame, path: str, keeps_blanks: bool = False, end_id: int = END_ID, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and cut those over ``capacity`` tokens.

    Each document's ids end with ``end_id``, so a null or empty text is one
    token. Returns per piece ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``.
    Rows without a ``doc_id`` are left out.
    """

    def function(ids: list[int], texts: list[bytes]) -> dict:
        encoder, rows = word_encoder(path, keeps_blanks), []
        for doc_id, text in zip(ids, texts):
            found = encoder.encode(text) + end_id.to_bytes(ID_BYTES, "little")
            for piece, at in enumerate(range(0, len(found), capacity * ID_BYTES)):
                part = found[at : at + capacity * ID_BYTES]
                rows.append((doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)))
        names = ("doc_id", "piece", "start", "length", "ids_crc32")
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return {name: pa.array(column, kind) for name, kind, column in zip(names, types, zip(*rows))}

    return map_texts(docs, function, "doc_id long, piece int, start long, length long, ids_crc32 long")


@dataclass(frozen=True)
class Range:
    """Pieces ``rank`` to ``rank + count`` of one length: ``each`` go into
    sequence ``sequence`` from ``offset`` on, the next ``each`` into the one after it."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int
    each: int


def best_choices(prices: np.ndarray) -> list[int]:
    """For every room up to the capacity, a length in the multiset of the highest total price that fits it.

    ``prices[l]`` is what a piece of length ``l`` is worth; index 0 is unused.
    The rest of the multiset is that of the room left. Lengths of no worth
    stand for room that stays empty.
    """
    capacity = len(prices) - 1
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = prices[1 : room + 1] + best[room - 1 :: -1]
        pick = int(worth.argmax())
        best[room], choice[room] = worth[pick], pick + 1
    return choice.tolist()


def fractional_program(counts: np.ndarray, steps: int) -> dict[tuple[tuple[int, int], ...], float]:
    """Configurations, as pairs of length and number, with fractional multiplicities.

    Solves the linear program that covers every length's pieces with as few
    sequences as possible, by multiplicative weights: a length's price falls
    exponentially with the share of its pieces that is covered. Each step
    prices by dynamic programming, and then every length still short of the
    step's goal takes the best configuration that holds it. No length is
    covered more than once, so multiplicities add up to at most the optimum;
    what the steps leave uncovered is for the rounding to place.
    """
    capacity = len(counts) - 1
    # Slightly more for a long piece than for short ones of the same total, as it is harder to place.
    sizes = np.arange(capacity + 1) / capacity
    start = np.where(counts > 0, sizes * (1 + sizes / 20), 0.0)
    pieces, covered = counts.tolist(), [0.0] * (capacity + 1)
    lengths = np.flatnonzero(counts)[::-1].tolist()
    solution: dict[tuple[tuple[int, int], ...], float] = {}
    for step in range(1, steps + 1):
        # The goal rises over the first tenth of the steps, so that no length uses up the others' best partners.
        goal = min(1.0, 10 * step / steps)
        limit = min(1.0, goal + 0.5)
        done = np.array(covered)
        prices = np.where(done < limit - 1e-9, start * np.exp(-done), 0.0)
        choice, worth = best_choices(prices), prices.tolist()
        for length in lengths:
            if covered[length] >= goal:
                continue
            configuration, room = {length: 1}, capacity - length
            while room > 0:
                if worth[choice[room]] > 0:
                    configuration[choice[room]] = configuration.get(choice[room], 0) + 1
                room -= choice[room]
            times = min((limit - covered[k]) * pieces[k] / n for k, n in configuration.items())
            times = min(times, (goal - covered[length]) * pieces[length] / configuration[length])
            if times > 1e-9:
                key = tuple(sorted(configuration.items(), reverse=True))
                solution[key] = solution.get(key, 0.0) + times
                for k, n in configuration.items():
                    covered[k] += times * n / pieces[k]
    return solution


def configurations(counts: np.ndarray, steps: int) -> list[tuple[dict[int, int], int]]:
    """The fractional program's configurations with whole multiplicities.

    The largest are rounded first, up as long as there are pieces for it.
    """
    left, chosen = counts.tolist(), []
    for key, times in sorted(fractional_program(counts, steps).items(), key=lambda item: (-item[1], item[0])):
        whole = min(math.ceil(times - 1e-6), *(left[length] // n for length, n in key))
        if whole > 0:
            chosen.append((dict(key), whole))
            for length, n in key:
                left[length] -= whole * n
    return chosen


def plan(counts: np.ndarray, steps: int = PRICING_STEPS) -> tuple[list[Range], int]:
    """Where the pieces of each length go, and the number of sequences.

    ``counts[l]`` is how many pieces have length ``l``. What the rounded linear
    program leaves is packed best-fit, longest first, and the result is
    compared with best-fit alone; the one with fewer sequences is taken.
    """
    options = [_pack(counts, configurations(counts, steps)), _pack(counts, [])] if counts.any() else [([], 0)]
    return min(options, key=lambda option: option[1])


def _pack(counts: np.ndarray, chosen: list[tuple[dict[int, int], int]]) -> tuple[list[Range], int]:
    capacity = len(counts) - 1
    used, ranges, sequences = np.zeros(len(counts), np.int64), [], 0
    open_runs: list[tuple[int, int, int]] = []  # room left, first sequence, how many

    def place(length: int, count: int, sequence: int, room: int, each: int) -> None:
        ranges.append(Range(length, int(used[length]), count, sequence, capacity - room, each))
        used[length] += count

    for configuration, times in chosen:
        room = capacity
        for length, n in configuration.items():
            place(length, n * times, sequences, room, n)
            room -= n * length
        insort(open_runs, (room, sequences, times))
        sequences += times
    for length in range(capacity, 0, -1):
        while count := int(counts[length] - used[length]):
            at = bisect_left(open_runs, (length,))
            is_new = at == len(open_runs)
            each = (capacity if is_new else open_runs[at][0]) // length
            if is_new:
                room, first, n = capacity, sequences, -(-count // each)
                sequences += n
            else:
                room, first, n = open_runs.pop(at)
            whole = min(n, count // each)
            if whole:
                place(length, whole * each, first, room, each)
                insort(open_runs, (room - each * length, first, whole))
            rest = min(count - whole * each, each) if whole < n else 0
            if rest:
                place(length, rest, first + whole, room, rest)
                insort(open_runs, (room - rest * length, first + whole, 1))
            if n > whole + bool(rest):
                insort(open_runs, (room, first + whole + bool(rest), n - whole - bool(rest)))
    return ranges, sequences


def pack(pieces: DataFrame, capacity: int = CAPACITY, steps: int = PRICING_STEPS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    other columns pass through. Pieces in a sequence follow each other
    without gaps from offset 0. The input is read several times, so pass a
    stored table. An empty table gives an empty result.
    """
    # One row for each length, so at most ``capacity`` rows are broadcast.
    sizes = pieces.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / F.lit(RANK_ROWS)).alias("_parts"))
    parted = pieces.join(F.broadcast(sizes), "length").select(
        *pieces.columns, F.pmod(F.xxhash64("doc_id", "piece"), "_parts").cast("int").alias("_part")
    )
    # A row for each part: at most ``capacity`` and one for every RANK_ROWS pieces.
    tally = parted.groupBy("length", "_part").count().toPandas().sort_values(["length", "_part"])
    parts = tally["length"].to_numpy(np.int64) << 32 | tally["_part"].to_numpy(np.int64)
    before = (tally.groupby("length")["count"].cumsum() - tally["count"]).to_numpy(np.int64)
    counts = np.zeros(capacity + 1, np.int64)
    np.add.at(counts, tally["length"].to_numpy(np.int64), tally["count"].to_numpy(np.int64))
    ranges = sorted(plan(counts, steps)[0], key=lambda r: (r.length, r.rank))
    table = np.array([(r.length, r.rank, r.sequence, r.offset, r.each) for r in ranges], np.int64).reshape(-1, 5)
    keys = table[:, 0] << 48 | table[:, 1]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, part, rank = (batch.column(n).to_numpy().astype(np.int64) for n in ("length", "_part", "_rank"))
            rank = rank - 1 + before[np.searchsorted(parts, length << 32 | part)]
            found = table[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            turn = rank - found[:, 1]
            columns = [batch.column(n) for n in batch.schema.names if n not in ("_part", "_rank")]
            columns += [
                pa.array(found[:, 2] + turn // found[:, 4]),
                pa.array(found[:, 3] + turn % found[:, 4] * length),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [*pieces.columns, "sequence_id", "offset"]
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    return parted.withColumn("_rank", F.row_number().over(order).cast("long")).mapInArrow(assign, schema)
