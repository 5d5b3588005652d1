"""Every operator against a brute-force version or an exact round trip."""

import hashlib
import os
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricecraft.llm import (
    chat,
    decontamination,
    line_dedup,
    packing,
    quality,
    repetition,
    simhash,
    substring_dedup,
    token_files,
    tokens,
    toxicity,
)

BLANKS = " \t\n\x0b\x0c\r"


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_repetition_counts(docs, texts):
    found = by_id(repetition.repetition_rules(docs))
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        words = text.encode().split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        row = found[key]
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(inside))
        assert row["word_chars"] == sum(len(w.decode()) for w in words)
        assert row["base_failed"] == (len(words) < 20 or 100 * len(inside) > 30 * len(words))


@pytest.mark.parametrize("many", [4096, 1])
def test_repeated_strings_go(docs, texts, many):
    """With ``many`` at 1, every window is dealt by its content."""
    length, data = 80, {k: t.encode() for k, t in texts.items()}
    counts = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    found = by_id(substring_dedup.remove_repeats(docs, length, many))
    for key, text in data.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int(np.sum(np.diff(np.concatenate(([0], gone.astype(int)))) > 0))
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        row = found[key]
        assert (bytes(row["kept"]), row["n_removed"], row["n_spans"]) == (kept, int(gone.sum()), runs)


def test_shared_lines_go(docs, texts):
    held, key_of = defaultdict(set), lambda line: line.strip(BLANKS).translate(
        str.maketrans(line_dedup.UPPER, line_dedup.LOWER)
    )
    for key, text in texts.items():
        for line in text.split("\n"):
            if len(key_of(line)) >= 40:
                held[key_of(line)].add(key)
    keeper = {line: max(keys) for line, keys in held.items() if len(keys) >= 5}
    assert keeper
    found = by_id(line_dedup.drop_shared_lines(docs))
    for key, text in texts.items():
        kept = [line for line in text.split("\n") if keeper.get(key_of(line), key) == key]
        assert (found[key]["text"], found[key]["n_lines"]) == ("\n".join(kept), text.count("\n") + 1)


def test_simhash_groups(docs, texts):
    prints = {k: simhash.fingerprint(t.encode()) for k, t in texts.items()}
    group = dict.fromkeys(texts)
    for key in sorted(texts):
        if group[key] is None:
            group[key], queue = key, [key]
            while queue:
                at = prints[queue.pop()]
                near = [k for k in texts if group[k] is None and (prints[k] ^ at).bit_count() <= 3]
                group.update(dict.fromkeys(near, key))
                queue += near
    found = by_id(simhash.near_duplicates(docs))
    assert {k: (int(r["fingerprint"], 16), r["component_id"]) for k, r in found.items()} == {
        k: (prints[k], group[k]) for k in texts
    }


def test_links_find_every_pair(spark):
    draw = np.random.default_rng(1)
    prints = {int(x) for x in draw.integers(-(2**63), 2**63, 40)}
    for x in list(prints):
        for n in (1, 2, 3, 4):
            flips = sum(1 << int(b) for b in draw.choice(63, n, replace=False))
            prints.add(x ^ flips)
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = simhash.links(spark.createDataFrame([(x,) for x in prints], "fp long"))
    assert {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("name,keeps_blanks", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_word_by_word_ids(texts, name, keeps_blanks):
    encoder = tokens.WordEncoder(tokens.tokenizer_path(name), keeps_blanks)
    odd = ["a \x01 b\x01", "x<|endoftext|> y", "don't  stop", "\n\n a\xa0  b "]
    # Words that do not part like plain letters: dotted capital I, signs among letters, combining marks.
    odd += ["İstanbul, ok", "a\xd7b. c\xf7d", "H̱a. ét", "\xc0\xc9$$$ stra\xdfe...", "a.̸b ;;", "it's! A12."]
    for text in [*texts.values(), *odd]:
        assert encoder.encode(text.encode()) == encoder.plain(text)


def test_packing(docs, scratch):
    packing.token_pieces(docs, tokens.tokenizer_path("word_bpe_49k.json"), capacity=100).write.parquet(f"{scratch}/p")
    rows = packing.pack(docs.sparkSession.read.parquet(f"{scratch}/p"), 100).collect()
    places = defaultdict(list)
    for row in rows:
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 100
    assert len(places) <= -(-sum(r["length"] for r in rows) // 100) * 1.05 + 1


def test_most_pieces_are_placed_by_the_linear_program():
    """On lengths made up for the test: a few common ones, and every other one now and then."""
    rnd = np.random.default_rng(3)
    lengths = np.minimum(np.concatenate([rnd.integers(1, 201, 4000), rnd.geometric(0.03, 6000), [200] * 500]), 200)
    counts = np.bincount(lengths, minlength=201)
    program = packing.fractional_program(counts, 200)
    covered = np.zeros(201)
    for key, times in program.items():
        assert sum(length * n for length, n in key) <= 200 and times > 0
        for length, n in key:
            covered[length] += times * n
    assert (covered <= counts + 1e-6).all()
    bound = -(-lengths.sum() // 200)
    assert sum(program.values()) <= bound
    placed = sum(times * sum(c.values()) for c, times in packing.configurations(counts, 200))
    assert placed > len(lengths) / 2
    ranges, sequences = packing.plan(counts)
    assert sequences <= bound * 1.002 + 1
    assert np.array_equal(np.bincount([r.length for r in ranges], [r.count for r in ranges], 201), counts)


def test_common_lengths_are_ranked_in_parts(docs, monkeypatch):
    """Pieces of one length, in parts of three, still fill their sequences without gaps."""
    monkeypatch.setattr(packing, "RANK_ROWS", 3)
    pieces = docs.sparkSession.range(50).selectExpr("id as doc_id", "0 as piece", "if(id < 40, 7L, 5L) as length")
    rows = packing.pack(pieces, 20).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 50
    ends = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
    assert max(ends.values()) <= 20


def test_token_files_read_back(docs, texts, scratch):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/t", path, block_ids=64)
    found, encoder, start = by_id(token_files.read_documents(docs.sparkSession, f"{scratch}/t")), tokens.WordEncoder(path, True), 0
    for key, text in sorted(texts.items()):
        ids = encoder.plain(text) + (2).to_bytes(4, "little")
        assert tuple(found[key]) == (key, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_benchmark_items_are_found(spark, docs, texts):
    item = texts[60][12:300].split(" ", 1)[1]
    benchmark = spark.createDataFrame([(1, item.replace("ka", "KA")), (2, "nothing of this kind is in any document"), (3, None), (4, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(k, 1) for k in range(60, 65)}


def test_conversations_read_back(spark):
    """Made-up conversations with marks, nulls and turns longer than a window."""
    marks = '&lt;</turn>\n<turn role="assistant">\\ &amp;'
    turns = [(1, 0, "system", "rules"), (1, 1, "user", marks), (1, 2, "assistant", marks)]
    turns += [(1, n, ("user", "assistant")[n % 2], f"turn {n} " * (n * 7 % 50)) for n in range(3, 40)]
    turns += [(2, 0, "assistant", None), (2, 1, None, "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = by_id(chat.digests(chat.format_windows(frame, 60, 30)), "conv_id")
    for key in (1, 2):
        own = [(r or "", t or "") for c, _, r, t in turns if c == key]
        whole, learned = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
        row = found[key]
        assert (row["n_turns"], row["turns_sha256"]) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


@pytest.mark.parametrize("system_words", [0, 5, 50, 95, 300])
def test_windows_keep_to_the_budget(spark, system_words):
    """Made-up conversations whose system turn leaves much, little or no room."""
    turns = [(1, 0, "system", "be kind " * system_words)] if system_words else []
    turns += [(1, n, ("user", "assistant")[n % 2], f"turn {n} " * (n * 11 % 37)) for n in range(1, 60)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.read_windows(chat.format_windows(frame, 200, 60)).withColumn("n", chat.count_tokens(F.col("text"))).collect()
    assert sum(len(w["turns"]) for w in windows) == len(turns)
    for window in windows:
        assert window["n"] <= 200 or (len(window["turns"]) == 1 and window["n_context"] <= 1)
    if system_words < 50:
        assert any(window["n_context"] > 1 for window in windows)


def test_benchmark_items_shorter_than_a_shingle(spark):
    """The texts are made up for this test."""
    docs = spark.createDataFrame([(1, "one two Three, four five six"), (2, "three one four two"), (3, "two")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "two three four"), (8, "two"), (9, "four two six")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(1, 7), (1, 8), (2, 8), (3, 8)}


def test_documents_delivered_twice_are_kept_once(spark, docs):
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    twice = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.union(docs), "")
    assert sorted(r["doc_id"] for r in twice.collect()) == sorted(r["doc_id"] for r in kept.collect())


def test_quality_verdicts(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    judged = quality.classify(documents, labels).join(labels, "doc_id")
    rates = {r["quality"]: r["kept"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.97 and rates[0] < 0.2


def test_repeated_ordinary_words_are_not_trusted_style(spark, data_root):
    """The junk texts are made up for this test."""
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet"))
    junk = spark.createDataFrame([(-1, "For " * 300, "en"), (-2, "Der " * 300, "de")], documents.schema)
    judged = by_id(quality.classify(documents.union(junk), labels).where("doc_id < 0"))
    assert [judged[key]["kept"] for key in (-1, -2)] == [False, False]


def test_quality_model_has_every_ngram(spark, docs):
    """Rare ones too, and in as many shards as it takes."""
    marked = docs.withColumn("source", F.when(F.col("doc_id") < 40, F.col("doc_id") + 1).otherwise(0))
    model = quality.train(marked)
    grams = set()
    for row in docs.collect():
        if words := (row["text"] or "").encode().split():
            text = " " * (quality.ORDER - 1) + b" ".join(words).decode() + " "
            grams |= {text[i : i + quality.ORDER] for i in range(len(text) - quality.ORDER + 1)}
    assert model.count() == len(grams)
    whole, parts = (by_id(quality.perplexities(marked, model, n)) for n in (len(grams), len(grams) // 2))
    assert whole.keys() == parts.keys()
    for key, row in whole.items():
        assert row["perplexity"] == pytest.approx(parts[key]["perplexity"])


def test_scoring_takes_little_memory_whatever_the_batch(spark):
    """The long texts are made up for this test."""
    model = spark.createDataFrame([(1, -1.0, -1.0)], "key long, p float, held float")
    add = quality._add_mean_log_probability(model)
    texts = [" ".join(str(i * k) for i in range(2_000)) for k in range(1, 401)]
    columns = {"doc_id": range(400), "lang": ["en"] * 400, "_text": range(400), "trusted": [False] * 400, "text": texts}
    batch = pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})
    tracemalloc.start()
    try:
        (scored,) = add(iter([batch]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert scored.num_rows == 400 and peak < 60e6


def test_toxicity_on_held_out_documents(spark, data_root):
    """The smaller tables have too few toxic documents to learn from."""
    documents = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(documents, toxicity.fit(documents, labels.where(~held_out)))
    rows = scored.join(labels.where(held_out), "doc_id").select("score", "toxic").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == y] for y in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.8


def test_rows_without_an_id_are_left_out(spark, scratch):
    """The texts are made up for this test."""
    text = "some words that are in a benchmark too " * 9
    docs = spark.createDataFrame([(1, text), (None, text)], "doc_id long, text string")
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/t", path)
    results = [
        repetition.repetition_rules(docs),
        toxicity.score(docs, (np.zeros(toxicity.BUCKETS), 0.0)),
        decontamination.contaminated(docs, spark.createDataFrame([(5, text)], "item_id long, text string")),
        simhash.near_duplicates(docs),
        packing.token_pieces(docs, path),
        token_files.read_documents(spark, f"{scratch}/t"),
        substring_dedup.remove_repeats(docs),
    ]
    assert [[r["doc_id"] for r in found.collect()] for found in results] == [[1]] * len(results)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert repetition.repetition_rules(none).isEmpty() and simhash.near_duplicates(none).isEmpty()
    assert line_dedup.drop_shared_lines(none).isEmpty() and substring_dedup.remove_repeats(none).isEmpty()
    pieces = packing.token_pieces(none, tokens.tokenizer_path("word_bpe_49k.json"))
    assert packing.pack(pieces).isEmpty()
    labels = none.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    assert quality.classify(none, labels).isEmpty() and toxicity.score(none, toxicity.fit(none, labels)).isEmpty()
