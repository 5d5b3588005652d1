"""Find licence phrases and notices in documents with one automaton of all of them.

A generalised suffix automaton holds every string of words that occurs in any
phrase or notice. A document's words are streamed through it, which gives for
every word the longest such string that ends there. Phrases are read off
directly. For notices, strings of several words become links, and links that
follow each other both in the document and in a notice are chained, so a notice
is found although some of its words are missing or changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricecraft.llm.licence_texts import PHRASES, TEMPLATES
from pricecraft.llm.texts import map_texts

# Words in the shortest string that counts towards a notice, words that may lie between two
# such strings, and the share of a notice's words that they must cover.
LINK_WORDS = 4
GAP_WORDS = 20
MIN_SHARE = 0.8

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
    "labels array<string>, score double, spans array<struct<label:string,first_word:long,last_word:long,share:double>>"
)

# Words are ASCII letters and digits and everything beyond ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """All strings of words that occur in any of several texts.

    A state stands for strings that end at the same places. ``link`` leads to
    the state of the longest suffix that ends at more places; ``ends`` are the
    places (text, words up to the end).
    """

    def __init__(self, texts: list[list[int]]) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, text in enumerate(texts):
            state = 0
            for place, word in enumerate(text, 1):
                state = self._extend(state, word)
                self.ends[state].add((number, place))
        # A string also ends wherever a longer string that it ends does.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of exactly the strings of ``before`` with ``word`` behind them."""
        found = self.steps[before][word]
        if self.length[found] == self.length[before] + 1:
            return found
        short = self._state(self.length[before] + 1, dict(self.steps[found]), self.link[found])
        self.link[found] = short
        while before >= 0 and self.steps[before].get(word) == found:
            self.steps[before][word] = short
            before = self.link[before]
        return short

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def stream(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For every word, the state and length of the longest known string that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.steps[state]:
                state, length = self.steps[state][word], length + 1
            yield state, length


@dataclass
class Link:
    """A string that a document and a notice share, and the best chain that it ends."""

    end: int
    place: int
    covered: int
    first: int


class Scanner:
    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]], link_words: int, gap_words: int) -> None:
        self.link_words, self.gap_words = link_words, gap_words
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        self.n_phrases = len(phrases)
        texts = [words_of(text.encode()) for text in [*phrases, *(text for _, text in templates)]]
        self.sizes = [len(text) for text in texts]
        self.numbers = {word: i for i, word in enumerate(dict.fromkeys(w for text in texts for w in text), 1)}
        self.automaton = SuffixAutomaton([[self.numbers[w] for w in text] for text in texts])
        # A string that ends with a phrase is in the phrase's own state or one that links to it.
        whole = [{text for text, place in ends if text < self.n_phrases and place == self.sizes[text]} for ends in self.automaton.ends]
        own = {}
        for state, found in enumerate(whole):
            for text in found:
                if self.automaton.length[state] >= self.sizes[text] > self.automaton.length[self.automaton.link[state]]:
                    own[text] = state
        self.phrases: list[list[int]] = [[] for _ in whole]
        for state in sorted(range(1, len(whole)), key=self.automaton.length.__getitem__):
            self.phrases[state] = self.phrases[self.automaton.link[state]] + [t for t, s in own.items() if s == state]
        self.shortest = min(self.sizes)

    def known_runs(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Longest stretches of words that all occur in some phrase or notice; others match nothing."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], numbers > 0, [0]))))
        starts, ends = edges[::2], edges[1::2]
        for i in np.flatnonzero(ends - starts >= self.shortest):
            yield int(starts[i]), numbers[starts[i] : ends[i]].tolist()

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], dict[int, list[Link]]]:
        """Phrases as (first word, phrase), and each notice's links in the order of their ends."""
        places, links = [], {}
        for start, run in self.known_runs(words):
            before = (0, 0)
            for end, (state, length) in enumerate(self.automaton.stream(run), start + 1):
                for phrase in self.phrases[state]:
                    if length >= self.sizes[phrase]:
                        places.append((end - self.sizes[phrase], phrase))
                if length <= before[1]:
                    self._add_links(links, end - 1, *before)
                before = state, length
            self._add_links(links, start + len(run), *before)
        return places, links

    def _add_links(self, links: dict[int, list[Link]], end: int, state: int, length: int) -> None:
        """Append a string that no further word extends to every place where notices hold it."""
        if length < self.link_words:
            return
        for text, place in sorted(self.automaton.ends[state]):
            if text < self.n_phrases:
                continue
            chain = links.setdefault(text, [])
            best = Link(end, place, length, end - length)
            # Only links near enough to be followed by this one are looked at.
            for other in reversed(chain):
                if other.end < end - length - self.gap_words:
                    break
                new = min(length, end - other.end, place - other.place)
                if new > 0 and other.covered + new > best.covered:
                    best = Link(end, place, other.covered + new, other.first)
            chain.append(best)

    def spans(self, links: dict[int, list[Link]]) -> list[tuple[str, int, int, float]]:
        """The best chain from each start: label, first and last word, share of the notice covered."""
        found = []
        for text, chain in links.items():
            best: dict[int, Link] = {}
            for link in chain:
                if link.first not in best or link.covered > best[link.first].covered:
                    best[link.first] = link
            found += [(self.labels[text], b.first, b.end - 1, b.covered / self.sizes[text]) for b in best.values()]
        return found


def scan_licences(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    link_words: int = LINK_WORDS,
    gap_words: int = GAP_WORDS,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """The licences that every document names or quotes.

    ``n_base`` counts the places of ``phrases``; ``first_word`` and
    ``last_word`` are the smallest and largest word number at which one starts
    (null if there is none), and ``base_labels`` their labels. ``spans`` are
    notices of ``templates`` of which at least ``min_share`` of the words were
    found, and ``labels`` joins both, sorted. ``score`` is the largest share
    of any notice found, 1 if a phrase was. Null, empty and other texts
    without a licence have no labels and score 0 or a small share. Rows
    without a ``doc_id`` are left out; columns other than ``doc_id`` and
    ``text`` are ignored; an empty table gives an empty result.
    """
    scanner = Scanner(phrases, templates, link_words, gap_words)

    def function(ids: list[int], texts: list[bytes]) -> dict:
        columns: dict[str, list] = {name: [] for name in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")}
        for text in texts:
            words = words_of(text)
            places, links = scanner.scan(words)
            spans = scanner.spans(links)
            base = {scanner.labels[phrase] for _, phrase in places}
            whole = sorted((span for span in spans if span[3] >= min_share), key=lambda span: span[1:3])
            columns["n_words"].append(len(words))
            columns["n_base"].append(len(places))
            columns["first_word"].append(min(places)[0] if places else None)
            columns["last_word"].append(max(places)[0] if places else None)
            columns["base_labels"].append(sorted(base))
            columns["labels"].append(sorted(base | {span[0] for span in whole}))
            columns["score"].append(1.0 if places else max((share for *_, share in spans), default=0.0))
            columns["spans"].append([dict(zip(("label", "first_word", "last_word", "share"), span)) for span in whole])
        kinds = {
            "first_word": pa.int64(),
            "last_word": pa.int64(),
            "base_labels": pa.list_(pa.string()),
            "labels": pa.list_(pa.string()),
            "spans": pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())])),
        }
        return {"doc_id": ids} | {name: pa.array(values, kinds.get(name)) for name, values in columns.items()}

    return map_texts(docs, function, SCHEMA)
