"""Vector codes, fill-in-the-middle and licence scans against brute force."""

import hashlib
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricecraft.llm import fill_middle, licences, vector_codes
from pricecraft.llm.licence_texts import TEMPLATES


def brute_codes(rows, parts, entries, rounds):
    """The codes, errors and codebooks of (id, label, integers), one vector at a time."""
    rows = sorted(rows)
    width = len(rows[0][2]) // parts

    def part_of(values, p):
        return values[p * width : (p + 1) * width]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    books = [[part_of(r[2], p) for r in rows[:entries]] for p in range(parts)]
    for turn in range(rounds + 1):
        chosen = {
            (r[0], p): min(range(len(books[p])), key=lambda e: (distance(part_of(r[2], p), books[p][e]), e))
            for r in rows
            for p in range(parts)
        }
        if turn == rounds:
            break
        members = defaultdict(list)
        for r in rows:
            for p in range(parts):
                members[p, chosen[r[0], p]].append(part_of(r[2], p))
        for (p, e), found in members.items():
            books[p][e] = [sum(column) // len(found) for column in zip(*found)]
    result = {}
    for r in rows:
        error = sum(distance(part_of(r[2], p), books[p][chosen[r[0], p]]) for p in range(parts))
        result[r[0]] = bytes(chosen[r[0], p] for p in range(parts)), error
    return result, books


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors of 8 components: copies, ties, and rows that cannot be used."""
    import random

    draw = random.Random(3)
    rows = [(i, draw.choice([0, 1, 1, None]), [draw.choice([-0.5, -0.01, 0.0, 0.25, draw.gauss(0, 1)]) for _ in range(8)]) for i in range(400)]
    rows += [(500 + i, 1, rows[3][2]) for i in range(50)]
    bad = [None, [], [0.5] * 7 + [None], [0.5] * 7 + [math.nan], [0.5] * 7 + [math.inf], [1.0] * 4, [1.0] * 6]
    rows += [(-1 - i, 0, vector) for i, vector in enumerate(bad)] + [(None, 0, [1.0] * 8)]
    rows = [(i, label, vector, "x") for i, label, vector in rows]
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, code string")


def test_vector_codes_equal_brute_force(vectors):
    integers = vector_codes.integer_vectors(vectors, 4).repartition(5)
    given = [(r.vec_id, r.label, r["values"]) for r in integers.collect()]
    original = {r.vec_id: r.embedding for r in vectors.collect()}
    assert len(given) == 450
    assert all(values == [math.floor(256 * x) for x in original[i]] for i, _, values in given)
    books = vector_codes.fit(integers, parts=4, entries=16, rounds=2)
    expected, expected_books = brute_codes(given, 4, 16, 2)
    assert books.entries.tolist() == expected_books
    coded = vector_codes.add_label_errors(vector_codes.encode(integers, books)).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded} == expected and len(coded) == 450
    sums = defaultdict(int)
    for i, label, _ in given:
        sums[label] += expected[i][1]
    assert all(r.label_error == sums[r.label] for r in coded)
    by_id = {i: values for i, _, values in given}
    for r in coded[:20]:
        restored = vector_codes.decode(bytes(r.code), books) * 256
        assert sum((a - b) ** 2 for a, b in zip(restored, by_id[r.vec_id])) == r.error


def test_vector_codes_of_few_huge_or_no_vectors(spark, vectors):
    none = vector_codes.integer_vectors(vectors.where("vec_id < 0 and size(embedding) = 0"), 4)
    assert vector_codes.encode(none, vector_codes.fit(none, 4)).count() == 0
    huge = spark.createDataFrame([(1, 0, [3e38] * 8), (2, 0, [-3e38] * 8), (3, 0, [0.0] * 8)], "vec_id long, label int, embedding array<float>")
    integers = vector_codes.integer_vectors(huge, 4)
    coded = vector_codes.encode(integers, vector_codes.fit(integers, 4, entries=2, rounds=0)).collect()
    assert {r.vec_id: r.error == 0 for r in coded} == {1: True, 2: True, 3: False} and all(r.error >= 0 for r in coded)


def expected_middle(doc_id, text):
    """Form, output and counts as the rules state them, character by character."""
    n = len(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not n or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middles_equal_plain_slicing_and_are_undone(spark, docs):
    odd = ["<M>", "x" * 3000 + "<S>", "a < P > <P", "é😀ß" * 40_000, "<S", "ab<" * 2000, "́" * 50, None, "", "copy " * 900, "copy " * 900]
    more = spark.createDataFrame([(1000 + i, t, "fr", 1) for i, t in enumerate(odd * 8)], docs.schema)
    everything = docs.union(more)
    moved = fill_middle.fill_in_middle(everything).withColumn("restored", fill_middle.original_text()).collect()
    texts = {r.doc_id: r.text or "" for r in everything.collect()}
    assert len(moved) == len(texts) and {r.form for r in moved} == {"plain", "psm", "spm"}
    for r in moved:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected_middle(r.doc_id, texts[r.doc_id])
        assert r.restored == texts[r.doc_id]
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_chunks_follow_content_and_find_marks_across_their_ends():
    import numpy as np

    draw = np.random.default_rng(1)
    passage = draw.integers(97, 123, 50_000).astype(np.uint8)
    alone = fill_middle.chunk_ends(passage)
    moved = fill_middle.chunk_ends(np.concatenate((draw.integers(97, 123, 777).astype(np.uint8), passage))) - 777
    assert len(alone) > 20 and set(alone[alone > 32]) == set(moved[moved > 32])
    text = b"ab<P>cd"
    for end in range(1, len(text)):
        assert fill_middle.ChunkedText(text, np.array([end]), fill_middle.ChunkMemory()).has_mark


def test_longest_known_strings_equal_brute_force():
    import random

    draw = random.Random(5)
    texts = [[draw.randrange(1, 4) for _ in range(draw.randrange(1, 12))] for _ in range(6)]
    automaton = licences.SuffixAutomaton(texts)
    words = [draw.randrange(1, 5) for _ in range(300)]
    for end, (state, length) in enumerate(automaton.stream(words), 1):
        def places(size):
            return {(t, i + size) for t, text in enumerate(texts) for i in range(len(text) - size + 1) if text[i : i + size] == words[end - size : end]}
        assert length == max(size for size in range(min(end, 12) + 1) if size == 0 or places(size))
        assert length == 0 or automaton.ends[state] == places(length)


def test_phrases_equal_a_word_by_word_search(spark):
    import random

    draw = random.Random(9)
    stock = ["MIT", "mit-license", "License", "apache", "general", "Public", "the", "ünder", "x9", "\n", "_", "GNU"]
    rows = [(i, " ".join(draw.choice(stock) for _ in range(draw.randrange(200)))) for i in range(60)] + [(90, None), (91, ""), (None, "mit license")]
    docs = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id long, text string, labels string")
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    found = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert len(found) == 62
    for i, text in rows[:-1]:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, label) for k in range(len(words)) for phrase, label in phrases.items() if tuple(words[k : k + len(phrase)]) == phrase]
        r, starts = found[i], [k for k, _ in places]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == sorted({label for _, label in places}) and set(r.base_labels) <= set(r.labels)


def test_notices_are_found_with_changes_and_others_left_alone(spark):
    notices = [(label, text) for label, text in TEMPLATES]
    texts, expected = [], []
    for label, text in notices:
        words = text.split()
        damaged = " ".join(w for i, w in enumerate(words) if len(words) < 20 or i % 25 != 7)
        texts.append("one two three " + damaged.upper() + " four five")
        expected.append(label)
    texts += ["the software is provided with a copy of the list and use of this file", "# " + notices[0][1] * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    for i, label in enumerate(expected):
        assert label in found[i].labels, (label, found[i])
        assert set(found[i].labels) == {label} | set(found[i].base_labels)
        assert found[i].spans[0].first_word >= 3 and 0.8 <= found[i].score <= 1
    assert found[len(expected)].labels == [] and found[len(expected)].score < 0.8
    assert len(found[len(expected) + 1].spans) == 3000
    assert licences.scan_licences(docs.where(F.lit(False))).count() == 0
