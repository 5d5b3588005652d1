"""Tokenizing with a published vocabulary, one distinct word at a time.

Both vocabularies used here never join characters across a blank, so a text's
ids are the ids of its words in order. Words recur far more often than texts,
so each Python worker keeps the ids of words it has seen.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import cache

from tokenizers import Tokenizer

# Words a worker remembers, about 300 bytes each; then it starts afresh.
MEMORY_WORDS = 1_000_000
ID_BYTES = 4

# A word with the blank before it, or the blanks that no word takes.
WORDS_WITH_BLANKS = re.compile(rb" ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
# Letters up to U+027F, and punctuation behind them that no contraction starts with.
LATIN_WORD = re.compile(rb"( ?(?:[A-Za-z]|[\xc3-\xc9][\x80-\xbf])+)([.,;:!?#$%&*]*)")
# White space outside ASCII, which the byte-level split joins with blanks beside it.
WIDE_BLANKS = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, int]:
    """The character that stands for each byte in the tokens of both vocabularies:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: 256 + i for i, byte in enumerate(hidden)}


class WordEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    ``keeps_blanks`` tells whether the vocabulary has tokens with white space
    (a word is then taken with the blanks before it) or drops it, and case too.
    """

    def __init__(self, path: str, keeps_blanks: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.keeps_blanks = keeps_blanks
        self.letters = byte_letters()
        self.known: dict[bytes, bytes] = {}
        # Words without the punctuation behind them, and that punctuation.
        self.parts: dict[str, bytes] = {}

    def plain(self, text: str) -> bytes:
        """Ids of a text by the tokenizer alone."""
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _letters(self, text: str) -> bytes:
        """Ids of Latin letters, with or without a blank before them."""
        shown = text.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.merges.tokenize(shown)]).tobytes()

    def _known_part(self, text: str, encode: Callable[[str], bytes]) -> bytes:
        ids = self.parts.get(text)
        if ids is None:
            ids = self.parts[text] = encode(text)
        return ids

    def _word(self, word: bytes) -> bytes:
        """Ids of one word. Latin letters with punctuation behind them always
        part there, so they go straight to the vocabulary's merges."""
        if parts := LATIN_WORD.fullmatch(word):
            core, marks = parts.groups()
            text = core.decode() if self.keeps_blanks else core.decode().lower()
            if text.lstrip(" ").isalpha():
                return self._known_part(text, self._letters) + self._known_part(marks.decode(), self.plain)
        return self.plain(word.decode())

    def encode(self, text: bytes) -> bytes:
        if self.keeps_blanks:
            if not text.isascii() and WIDE_BLANKS.search(text.decode()):
                return self.plain(text.decode())
            words = WORDS_WITH_BLANKS.findall(text)
        else:
            words = text.split()
        found = list(map(self.known.get, words))
        if None in found:
            new = {w for w, ids in zip(words, found) if ids is None}
            if len(self.known) + len(new) > MEMORY_WORDS:
                self.known.clear()
                self.parts.clear()
                new = set(words)
            self.known.update((w, self._word(w)) for w in new)
            found = map(self.known.__getitem__, words)
        return b"".join(found)


@cache
def word_encoder(path: str, keeps_blanks: bool) -> WordEncoder:
    """One encoder per vocabulary file and Python worker."""
    return WordEncoder(path, keeps_blanks)
