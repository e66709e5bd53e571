"""Every stage of the corpus pipeline on a small table made up for the test, odd rows included."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from termsight.session import materialize

WORDS = "harbour lantern meadow bottle curtain pebble ladder orchard whistle blanket saddle chimney".split()


def prose(seed: int, n: int = 60) -> str:
    return " ".join(WORDS[zlib.crc32(f"{seed}-{i}".encode()) % 12] + str(zlib.crc32(f"{i}+{seed}".encode()) % 89) for i in range(n))


@pytest.fixture(scope="module")
def case(spark, tables):
    """The table, its folder, and for each id the stage that should drop it."""
    root = tables["sf0.001"]
    like = spark.read.parquet(f"{root}/documents.parquet")
    item = spark.read.parquet(f"{root}/benchmark.parquet").where("length(text) > 60").orderBy("item_id").first()["text"]
    near = prose(5).split()
    texts = {
        # Abuse made up for the test.
        1: "You idiot, you stupid liar. You are a moron and a coward! I will hurt you, you fool.",
        2: prose(2), 3: f"{prose(3)}\nA line that two documents share", 4: f"a LINE that two documents share \n{prose(4)}",
        5: " ".join(near), 6: " ".join([*near[:-1], "changed"]), 7: f"{prose(7)} {item} {prose(8)}", 8: None, 9: "", 10: " \n\t",
    }
    rows = [*texts.items(), (2, texts[2]), (8, None), (None, prose(2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Also a column that no stage knows, named like one of their results.
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema if f.name not in ("doc_id", "text")]
    docs = docs.select("*", *others, F.lit(7).alias("component_id"))
    return docs, root, {1: "toxicity", 6: "near_dedup", 7: "decontamination"}


def test_each_stage_drops_only_what_it_should(spark, case):
    docs, root, dropped = case
    left = Counter(r.doc_id for r in docs.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = materialize(stage(spark, docs, root))
        assert found.columns == docs.columns
        left = Counter({d: n for d, n in left.items() if dropped.get(d) != name})
        assert Counter(r.doc_id for r in found.collect()) == left, name
        docs = found
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts[3].endswith("share") and texts[4] == prose(4) and texts[2] == prose(2) and not texts[8]
    pieces = corpus_pipeline.packed(spark, docs, root).collect()
    assert {p.doc_id for p in pieces} == set(left) and {p.doc_tokens for p in pieces if p.doc_id in (8, 9)} == {1}


def test_stages_take_an_empty_table(spark, case):
    docs, root, _ = case
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0
