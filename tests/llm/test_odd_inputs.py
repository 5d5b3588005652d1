"""Clashing column names, very long texts and verdicts that rest on the method's own limits."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pricecraft.llm import line_dedup, repetition, substring_dedup


def test_other_columns_never_clash(spark, docs):
    names = ["_id", "_doc_id", "_dropped", "_Dropped_", "dropped", "component_id"]
    odd = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    dropped = line_dedup.drop_shared_lines(odd)
    assert dropped.columns == [*odd.columns, "n_lines", "n_dropped"]
    plain = {r["doc_id"]: r["text"] for r in line_dedup.drop_shared_lines(docs).collect()}
    assert {r["doc_id"]: r["text"] for r in dropped.collect()} == plain
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, odd, "")
    assert kept.columns == odd.columns
    assert kept.count() == corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").count()


def test_long_texts_have_the_same_anchors_in_parts(monkeypatch):
    draw = np.random.default_rng(4)
    texts = [draw.integers(97, 101, size).astype(np.uint8).tobytes() for size in (5000, 0, 30, 80, 2047)]

    def anchors():
        number, start, size, anchor, _ = substring_dedup.contexts(texts, 80)
        return sorted((t, a + i, h) for t, a, s, h in zip(number, start, size, anchor) for i in range(s - 79))

    whole = anchors()
    assert len(whole) == sum(max(len(t) - 79, 0) for t in texts)
    monkeypatch.setattr(substring_dedup, "PLACE_BITS", 10)
    assert anchors() == whole


def test_short_repeats_fail_texts_that_the_base_rules_keep(spark):
    """The texts are made up for this test."""
    varied = " ".join(f"word{i}" for i in range(80))
    texts = {
        1: " ".join(word for i in range(12) for word in [f"say{i}"] * 7),
        2: varied,
        3: varied + " " + " ".join(f"word{i}" for i in range(7)),
        4: "# a <b>\n# a <b>\n\n  \n\n% c\n" + varied,
    }
    rows = {r["doc_id"]: r for r in repetition.repetition_rules(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {key: (r["base_failed"], r["kept"]) for key, r in rows.items()} == {
        1: (False, False), 2: (False, True), 3: (False, True), 4: (False, True)
    }
    assert (rows[1]["n_repeat_words"], rows[1]["covered_fraction"], rows[1]["longest_repeat"]) == (0, 1.0, 6)
    shared = sum(len(f"word{i}") for i in range(7))
    assert rows[3]["covered_fraction"] == 2 * shared / rows[3]["word_chars"]
    assert (rows[4]["n_symbols"], rows[4]["n_dup_lines"]) == (7, 1)
