"""Quality rules on repetition within a document, from suffix arrays of its words."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from pricecraft.llm import suffixes
from pricecraft.llm.texts import map_texts, starts_of

BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Limits of the verdict: share of a text's word characters inside repeated
# strings of SHORT_WORDS words or more, and words in the longest string that
# occurs twice. Short strings show repetition that the base rules miss, such as
# a word said seven times.
SHORT_WORDS = 4
MAX_COVERED = 0.3
MAX_REPEAT_WORDS = 200

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, covered_fraction double, longest_repeat long, kept boolean"
)


def _characters(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def repetition_rules(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    short: int = SHORT_WORDS,
    max_covered: float = MAX_COVERED,
    max_repeat: int = MAX_REPEAT_WORDS,
) -> DataFrame:
    """Counts on words, symbols, lines and repeats of every document, and whether it is kept.

    Rows without a ``doc_id`` are left out.

    The longest common prefixes of a document's sorted word suffixes give its
    maximal repeated word strings. ``n_repeat_words`` are the words that those
    of at least ``window`` words cover together, ``covered_fraction`` is the
    share of the word characters that those of at least ``short`` words cover,
    and ``longest_repeat`` is the longest in words. A document fails the base
    rules with fewer than 20 words or over 30 % of its words repeated, and is
    kept if it also stays within ``max_covered`` and ``max_repeat``. Null,
    empty and blank texts have no words and fail. Columns of ``docs`` other
    than ``doc_id`` and ``text`` are ignored; an empty table gives an empty
    result.
    """

    def function(ids: list[int], texts: list[bytes]) -> dict:
        words = [text.split() for text in texts]
        n_words = np.array([len(w) for w in words], np.int64)
        number = defaultdict(count().__next__)
        total = int(n_words.sum())
        flat = [w for part in words for w in part]
        symbols = np.fromiter(map(number.__getitem__, flat), np.int64, total)
        document = np.repeat(np.arange(len(ids)), n_words)
        starts = starts_of(n_words)
        ends = np.repeat(starts + n_words, n_words)
        order, ranks = suffixes.suffix_order(document * (len(number) + 1) + symbols, ends)
        longest = suffixes.repeated_lengths(order, suffixes.common_prefixes(order, ranks, ends))
        repeated, often = suffixes.covered(longest, window), suffixes.covered(longest, short)
        length_of = np.fromiter(map(_characters, number), np.int64, len(number))
        lengths = length_of[symbols] if total else symbols
        inside = np.bincount(document, repeated, len(ids)).astype(np.int64)
        characters = np.bincount(document, lengths, len(ids)).astype(np.int64)
        fraction = np.bincount(document, lengths * often, len(ids)) / np.maximum(characters, 1)
        longest_repeat = np.zeros(len(ids), np.int64)
        np.maximum.at(longest_repeat, document, longest)
        failed = (n_words < MIN_WORDS) | (100 * inside > MAX_REPEATED_PERCENT * n_words)
        return {
            "doc_id": ids,
            "n_words": n_words,
            "word_chars": characters,
            "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
            "n_dup_lines": [_repeated_lines(t) for t in texts],
            "n_repeat_words": inside,
            "base_failed": failed,
            "covered_fraction": fraction,
            "longest_repeat": longest_repeat,
            "kept": ~failed & (fraction <= max_covered) & (longest_repeat <= max_repeat),
        }

    return map_texts(docs, function, SCHEMA)
