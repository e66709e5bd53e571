"""Whole-document packing: every token once, sequences never too long, and hardly more of them than needed."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from termsight.llm import best_fit_packing
from termsight.llm.best_fit_packing import BytePairEncoder, fill_sequences, pack_best_fit, plan_configurations
from termsight.llm.texts import load_tokenizer, tokenizer_path


def test_ids_of_words_make_up_the_ids_of_any_text():
    parts = [" ", "  ", "\n", "\t", "\x1c", "　", "a", "it's", "Élan", "Éa,", "12", "!?", "\x85", "x" * 70, ".", "ﬁ", "²", "<|endoftext|>"]
    draw, path = random.Random(1), tokenizer_path("byte_bpe_50k.json")
    encoder = BytePairEncoder(path)
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 9)))
        assert encoder.encode(text).tolist() == load_tokenizer(path).encode(text, add_special_tokens=False).ids, repr(text)


# Lengths, and the fewest sequences of 100 that hold them.
@pytest.mark.parametrize("lengths, fewest", [
    ([], 0), ([100, 100, 1], 3), ([60, 40] * 50, 50), ([51] * 30, 30), ([34, 33, 33] * 40, 40), ([70, 30] * 60, 60), ([1] * 250, 3),
])
def test_lengths_that_fit_exactly_fill_the_fewest_sequences(lengths, fewest):
    plan = plan_configurations({n: c for n, c in Counter(lengths).items() if 25 < n < 100}, 100)
    sequence, _ = fill_sequences(lengths, plan, 100)
    assert len(set(sequence)) == fewest


def test_random_lengths_leave_little_room():
    draw = random.Random(2)
    lengths = [draw.randint(1, 1024) for _ in range(5000)]
    plan = plan_configurations({n: c for n, c in Counter(lengths).items() if 256 < n < 1024}, 1024)
    sequence, offset = fill_sequences(lengths, plan, 1024)
    laid = defaultdict(list)
    for place in sorted(zip(sequence, offset, lengths)):
        laid[place[0]].append(place[1:])
    for places in laid.values():
        assert [start for start, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(laid) <= sum(lengths) / 1024 * 1.02


def test_every_token_of_every_document_is_packed_once(spark, monkeypatch):
    monkeypatch.setattr(best_fit_packing, "SHARD_PIECES", 20)
    path = tokenizer_path("byte_bpe_50k.json")
    # Texts made up for the test, with null, empty and very long ones and a repeated row.
    texts = [None, "", " \n", "word", "long " * 3000, *(f"River {i}. " * (i * 3) for i in range(40))]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, "word", 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    pieces, rooms = defaultdict(list), defaultdict(int)
    for row in pack_best_fit(docs, path, capacity=64).collect():
        pieces[row.doc_id].append(row)
        rooms[row.sequence_id] += row.length
    assert max(rooms.values()) <= 64
    assert len(pieces[3]) == 2 and len(pieces[None]) == 1
    for doc_id, text in enumerate(texts):
        ids, at = [*load_tokenizer(path).encode(text or "", add_special_tokens=False).ids, 2], 0
        for k, row in enumerate(sorted(pieces[doc_id], key=lambda r: r.start)[:: 2 if doc_id == 3 else 1]):
            assert (row.piece, row.start) == (k, at) and (k == 0 or row.length == 64)
            assert row.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[at : at + row.length]))
            at += row.length
        assert at == len(ids)
    assert pack_best_fit(docs.limit(0), path).count() == 0
