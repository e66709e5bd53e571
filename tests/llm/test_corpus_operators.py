"""Corpus operators against brute-force versions, on small tables that the tests make up."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from termsight.llm import line_dedup, token_counts
from termsight.llm.cuckoo import CuckooFilter
from termsight.llm.decontamination import benchmark_matches, closest_end
from termsight.llm.licenses import TEMPLATES, license_notices
from termsight.llm.line_dedup import LEAST_SHARDS, add_documents, delete_documents, drop_shared_lines, index_in_parts, line_digests
from termsight.llm.near_duplicates import links_between, near_duplicate_groups
from termsight.llm.packing import pack_documents
from termsight.llm.passages import remove_passages, repeated_passages
from termsight.llm.quality import BUCKETS, SMOOTHING, judge_quality
from termsight.llm.texts import load_tokenizer, shingle_set, tokenizer_path
from termsight.llm.token_counts import count_tokens
from termsight.llm.tool_calls import link_tool_calls
from termsight.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

WORDS = "river stone light garden window paper silver morning table forest copper winter engine letter bridge market".split()


def prose(seed: int, n: int) -> str:
    """Made-up sentences that differ from seed to seed."""
    words = [WORDS[zlib.crc32(f"{seed}-{i}".encode()) % 16] + str(zlib.crc32(f"{i}+{seed}".encode()) % 97) for i in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


ODD = [None, "", " \n\t", "word", "\n\nTwo  words\n", "a\x1cb École İx!? 12", "<|endoftext|> it's", "long " * 5000]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and very long texts, a null id, and extra columns named like results."""
    rows = [(i, t, 7) for i, t in enumerate(ODD)] + [(3, "word", 7), (None, "no id", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_every_operator_takes_odd_and_empty_tables(spark, odd):
    items = docs_of(spark, [None, prose(1, 20)]).withColumnRenamed("doc_id", "item_id")
    trusted = spark.createDataFrame([(4,), (None,)], "doc_id long")
    word, byte = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")
    one_each = [
        lambda d: near_duplicate_groups(d), lambda d: judge_quality(d, trusted), lambda d: count_tokens(d, byte),
        lambda d: drop_shared_lines(d, add_documents(d)), lambda d: score_toxicity(d, ToxicityModel()),
    ]
    for operator in one_each:
        assert operator(odd).count() == odd.count()
        assert operator(odd.limit(0)).count() == 0
    for operator in (lambda d: benchmark_matches(d, items), repeated_passages, license_notices, lambda d: pack_documents(d, word)):
        operator(odd).collect()
        assert operator(odd.limit(0)).count() == 0


def test_token_counts_equal_the_tokenizer(spark, odd):
    tokenizer = load_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    for row in count_tokens(odd, tokenizer_path("byte_bpe_50k.json")).where("doc_id IS NOT NULL").collect():
        text = ODD[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_word_pieces_add_up_to_the_tokens_of_any_text(spark, monkeypatch):
    """Also when no word is common enough to be looked up, so that every one is joined."""
    parts = [" ", "  ", "\n", "\t", "\x1c", "\u3000", "a", "it's", "Élan", "12", "!?", "\x85", "x" * 70]
    texts = ["".join(parts[zlib.crc32(f"{i}.{k}".encode()) % len(parts)] for k in range(12)) for i in range(400)]
    path = tokenizer_path("byte_bpe_50k.json")
    wanted = {i: len(load_tokenizer(path).encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    for common in (token_counts.COMMON_WORDS, 0):
        monkeypatch.setattr(token_counts, "COMMON_WORDS", common)
        assert {r.doc_id: r.n_tokens for r in count_tokens(docs_of(spark, texts), path).collect()} == wanted


def test_packing_is_an_exact_partition_with_little_padding(spark):
    texts = [*ODD, *(prose(i, 40 * i) for i in range(60))]
    path = tokenizer_path("word_bpe_49k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs_of(spark, texts).coalesce(1), path, capacity=512).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text in enumerate(texts):
        ids, at = [*load_tokenizer(path).encode(text or "", add_special_tokens=False).ids, 2], 0
        for row in sorted(pieces[doc_id], key=lambda r: r.start):
            data = b"".join(i.to_bytes(4, "little") for i in ids[at : at + row.length])
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(data))
            at += row.length
        assert at == len(ids)
    padding = total = 0
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 512
        total, padding = total + at, padding + (0 if at & (at - 1) == 0 else 512 - at)
    assert padding < 0.05 * total


def test_near_duplicates_equal_exhaustive_comparison(spark):
    texts = []
    for group in range(12):
        base = prose(group, 120).split()
        for copy in range(group):
            texts.append(" ".join(w if (i + copy * 7) % 120 >= copy % 4 else "changed" for i, w in enumerate(base)))
    texts += [None, "", "two words", "two words", prose(99, 50)]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicate_groups(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), c) for i, c in enumerate(component)}


def test_blocks_of_sets_are_compared_exactly():
    base = prose(31, 60).split()
    texts = [" ".join(base[: 60 - cut]) for cut in range(0, 30, 3)] + [prose(32, 60), ""]
    block = [{"doc_id": i, "group": i, "shingles": shingle_set(t, 3).tobytes()} for i, t in enumerate(texts)]
    sets = [set(shingle_set(t, 3).tolist()) for t in texts]
    linked = {(a, b) for a in range(6) for b in range(6, 12) if 100 * len(sets[a] & sets[b]) >= 85 * max(1, len(sets[a] | sets[b]))}
    assert linked and set(links_between(block[:6], block[6:], 85)) == linked
    assert links_between([m | {"group": 0} for m in block[:6]], [m | {"group": 0} for m in block[6:]], 85) == []
    assert links_between(block[-1:], block[:3], 85) == []


def kept_texts(docs, index):
    return {r.doc_id: r.text for r in drop_shared_lines(docs, index).collect()}


def test_line_dedup_is_incremental_and_reversible(spark):
    shared, other = "A line that many documents share", "Another line, held by fewer of them"
    docs = docs_of(spark, [f"{shared}\nown text 0", f" {shared.upper()} \n{other}\nshort\nshort", f"{other}\n{other}\nshort", None])
    whole = add_documents(docs)
    steps = add_documents(docs.where("doc_id = 1"), add_documents(docs.where("doc_id != 1")))
    want = {0: f"{shared}\nown text 0", 1: f"{other}\nshort\nshort", 2: "short", 3: ""}
    assert kept_texts(docs, whole) == kept_texts(docs, steps) == want
    less = delete_documents(whole, docs.where("doc_id = 0"))
    rest = docs.where("doc_id != 0")
    assert kept_texts(rest, less) == kept_texts(rest, add_documents(rest)) == {1: f" {shared.upper()} \n{other}\nshort\nshort", 2: "short", 3: ""}
    again = add_documents(docs.where("doc_id = 0"), less)
    assert kept_texts(docs, again) == want


def test_shared_lines_equal_a_plain_loop(spark, monkeypatch):
    """Also when parts are added one by one, documents come twice, and the filters are dealt anew as the index grows."""
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 3)
    stock = [f"  Stock LINE {i}\t" if i % 3 else f"stock line {i}" for i in range(60)] + ["short", "", "İstanbul é", "stock line 1"]
    texts = ["\n".join(stock[zlib.crc32(f"{d}:{k}".encode()) % 64] for k in range(d % 9)) for d in range(50)] + [None]
    keys = [[x.strip(" \t\n\x0b\f\r").translate({c: c + 32 for c in range(65, 91)}) for x in (t or "").split("\n")] for t in texts]
    first = {}
    for doc_id, lines in enumerate(keys):
        for key in lines:
            first.setdefault(key, doc_id)
    wanted = {
        d: "\n".join(x for x, key in zip((t or "").split("\n"), lines) if len(key) < 10 or first[key] == d)
        for d, (t, lines) in enumerate(zip(texts, keys))
    }
    docs = docs_of(spark, texts)
    index = index_in_parts(docs, parts=3)
    assert index.shards > LEAST_SHARDS and kept_texts(docs, index) == wanted
    assert kept_texts(docs, add_documents(docs.where("doc_id < 20"), index)) == wanted


def test_columns_of_any_name_stay_when_lines_go(spark):
    line = "A line that both documents hold"
    docs = spark.createDataFrame([(1, line, 5, 6, 7, 8), (2, line, 5, 6, 7, 8)], "key int, text string, _id int, dropped int, doc_id int, `a.b` int")
    found = drop_shared_lines(docs, add_documents(docs, id_col="key"), id_col="key").orderBy("key")
    assert found.columns == [*docs.columns, "lines"]
    assert [tuple(r)[:6] for r in found.collect()] == [(1, line, 5, 6, 7, 8), (2, "", 5, 6, 7, 8)]


def lines_with_one_fingerprint():
    """Two made-up lines that the smallest filter can't tell apart."""
    seen = {}
    for i in range(200_000):
        line = f"made-up line {i}"
        digest = line_digests(line, 10)[0]
        mark, *places, _ = CuckooFilter._places(int.from_bytes(digest[8:], "little"), CuckooFilter(expected=1).tables[0])
        other = seen.setdefault((int.from_bytes(digest[:4], "big") % LEAST_SHARDS, mark, *sorted(places)), line)
        if other != line:
            return other, line


def test_lines_that_share_a_fingerprint_outlive_each_other(spark):
    first, second = lines_with_one_fingerprint()
    docs = docs_of(spark, [first, second, second])
    start = docs.where("doc_id = 0")
    for index in (add_documents(docs.where("doc_id < 2")), add_documents(docs.where("doc_id = 1"), add_documents(start))):
        index = add_documents(docs.where("doc_id = 2"), delete_documents(index, start))
        assert [(r.n_documents, r.keeper) for r in index.counts.collect()] == [(2, 1)]


def test_repeated_passages_go_from_later_documents(spark):
    passage = prose(5, 60) + "."
    docs = docs_of(spark, [f"{prose(1, 45)} {passage} {prose(2, 45)}", prose(3, 90), f"{prose(4, 45)} {passage.upper()}\n{prose(6, 45)}"])
    spans = repeated_passages(docs)
    assert {(r.doc_id, r.first_doc_id) for r in spans.collect()} == {(2, 0)}
    texts = {r.doc_id: r.text for r in remove_passages(docs, spans).collect()}
    assert texts[0] and texts[1] == prose(3, 90)
    assert passage.upper()[20:-20] not in texts[2] and prose(6, 45) in texts[2]


def test_repeated_lines_equal_a_plain_search(spark):
    """Texts made up for this test, of lines from a small stock, against a loop over all lines."""
    stock = [f"{prose(200 + i, 8)}\n" for i in range(40)]
    texts = ["".join(stock[zlib.crc32(f"{d}/{k}".encode()) % 40] for k in range(d % 7)) + f"{prose(300 + d, 9)}\n" for d in range(30)]
    kept_by, wanted = {}, {}
    for doc_id, text in enumerate(texts):
        run, at = [], 0
        for line in [*text.splitlines(keepends=True), None]:
            if line in kept_by:
                run.append((at, at + len(line), kept_by[line]))
            else:
                if len(run) >= 3:  # 24 words
                    wanted[doc_id] = wanted.get(doc_id, []) + run
                run = []
                kept_by[line] = doc_id
            at += len(line or "")
        assert kept_by.pop(None) == doc_id
    found = defaultdict(dict)
    for r in repeated_passages(docs_of(spark, texts)).collect():
        found[r.doc_id] |= {i: r.first_doc_id for i in range(r.start, r.end)}
    assert wanted and found == {d: {i: keeper for a, b, keeper in run for i in range(a, b)} for d, run in wanted.items()}


def test_each_repeated_sentence_has_a_true_keeper(spark):
    a, b, c, d = (f"{prose(400 + i, 12).replace('.', '')}. " for i in range(4))
    docs = spark.createDataFrame([(1, a + b + c), (3, a + b + c + d), (5, b + c + d)], "doc_id long, text string")
    spans = repeated_passages(docs)
    assert {(r.doc_id, r.n_words, r.first_doc_id) for r in spans.collect()} == {(3, 36, 1), (5, 24, 1), (5, 12, 3)}
    assert {r.doc_id: r.text for r in remove_passages(docs, spans).collect()} == {1: a + b + c, 3: d, 5: ""}


def test_own_lines_between_repeated_ones_stay(spark):
    # Forms made up for this test: the same two paragraphs around a name.
    above, below = f"{prose(11, 30)}.", f"{prose(12, 30)}."
    names = ["Ada Byron", "John Smith", "Mary Major"]
    docs = docs_of(spark, [f"{above}\n{name}\n{below}" for name in names] + [f"{prose(13, 30)}\nJohn Smith\n{prose(14, 30)}"])
    texts = {r.doc_id: r.text for r in remove_passages(docs, repeated_passages(docs)).collect()}
    assert [texts[i].strip() for i in (1, 2)] == names[1:] and texts[3] == docs.where("doc_id = 3").first().text


def test_passages_within_long_sentences_are_found(spark):
    plain = [prose(20 + i, 50).replace(".", "") for i in range(30)]
    docs = docs_of(spark, [f"{prose(60, 40).replace('.', '')} {' '.join(plain)}"] + [f"{prose(70 + i, 31).replace('.', '')} {p} {prose(100 + i, 23).replace('.', '')}" for i, p in enumerate(plain)])
    spans = repeated_passages(docs).collect()
    assert {r.doc_id for r in spans} == set(range(1, 31)) and all(20 <= r.n_words <= 50 for r in spans)


def test_edit_distance_equals_the_full_table():
    for seed in range(200):
        a, b = ("".join("abc"[zlib.crc32(f"{seed}{k}{i}".encode()) % 3] for i in range(1 + seed % n)) for k, n in (("p", 9), ("t", 16)))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        found = closest_end(a, b, len(a))
        assert found[0] == min(row) or min(row) == row[0] == len(a)


def test_benchmark_items_are_found_with_edits(spark):
    item = prose(8, 25)
    edited = item.replace("a", "e", 3)[:-2]
    docs = docs_of(spark, [f"{prose(1, 50)} {item.upper()} {prose(2, 9)}", f"x {edited} y", prose(3, 300), None])
    items = spark.createDataFrame([(70, item), (71, "too short"), (72, None)], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.distance) for r in benchmark_matches(docs, items).collect()}
    assert found.keys() == {0, 1} and found[0] == (70, 0) and found[1][0] == 70 and 0 < found[1][1] <= 5


def test_short_benchmark_items_are_found_as_whole_words(spark):
    docs = docs_of(spark, ["Quiz: who  wrote\nEmma? Nobody knew.", "who wrote Emmas?", "so who wrote emma", "Somewho wrote Emma", "who wrode Emma"])
    items = spark.createDataFrame([(5, "Who wrote Emma"), (6, " ")], "item_id long, text string")
    found = [(r.doc_id, r.item_id, r.distance, r.start, r.end) for r in benchmark_matches(docs, items).collect()]
    assert sorted(found) == [(0, 5, 0, 6, 20), (2, 5, 0, 3, 17)]


def test_quality_measures_equal_plain_counts(spark):
    texts = [prose(i, 30 * i) for i in range(6)] + ["same three words " * 30, "Line with $$\nLine with $$\n \n" + prose(7, 60), None]
    found = {r.doc_id: r for r in judge_quality(docs_of(spark, texts), spark.createDataFrame([(3,), (4,)], "doc_id long")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if counts[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_dup_lines, row.n_symbols) == (len(lines) - len(set(lines)), (text or "").count("$"))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_scores_equal_plain_multinomials(spark):
    texts = [prose(i, 25 * i) for i in range(8)] + ["one", "", None]
    trusted, grams = {2, 5}, []

    def hashed(data, seed=42):
        return xxhash.xxh64_intdigest(data, seed=seed)

    for text in texts:
        words = [hashed(w.encode()).to_bytes(8, "little") for w in (text or "").split()]
        pairs = [hashed(b, hashed(a)) if b else hashed(a) for a, b in zip(words, [*words[1:], None])]
        grams.append([int.from_bytes(w, "little") % BUCKETS for w in words] + [p % BUCKETS for p in pairs])
    corpus, good = Counter(g for doc in grams for g in doc), Counter(g for i in trusted for g in grams[i])

    def log_share(counts, bucket):
        return math.log((counts[bucket] + SMOOTHING * (counts.total() + 1) / BUCKETS) / ((counts.total() + 1) * (1 + SMOOTHING)))

    ids = spark.createDataFrame([(i,) for i in trusted], "doc_id long")
    for row in judge_quality(docs_of(spark, texts), ids).collect():
        own = grams[row.doc_id]
        score = sum(log_share(good, g) - log_share(corpus, g) for g in own) / max(1, len(own))
        assert row.score == pytest.approx(score, abs=1e-5)
        assert row.kept == (not row.base_failed and score >= -0.1)


def test_licenses_tell_versions_apart(spark):
    notice = "This work is licensed under the GNU General Public License, version {}."
    docs = docs_of(spark, [f"{prose(1, 33)} {notice.format(2)}", f"{notice.format(3)}\n{prose(2, 50)}", f"{prose(3, 7)}\nreleased under the  MIT license", prose(4, 99)])
    assert {(r.doc_id, r.license) for r in license_notices(docs).collect()} == {(0, "GPL-2.0"), (1, "GPL-3.0"), (2, "MIT")}


def test_long_notices_and_neighbouring_ones_are_found(spark):
    notices = [(name, notice) for name, given in TEMPLATES.items() for notice in given]
    long = " ".join(prose(5, 60).split())
    docs = docs_of(
        spark,
        [f"{prose(i, 40)}\n{notice}\n{prose(i + 50, 40)}" for i, (_, notice) in enumerate(notices)]
        + ["Released under the MIT License. Licensed under the Apache License, Version 2"],
    )
    found = defaultdict(set)
    for r in license_notices(docs).collect():
        found[r.doc_id].add(r.license)
    assert found == {i: {name} for i, (name, _) in enumerate(notices)} | {len(notices): {"MIT", "Apache-2.0"}}
    own = license_notices(docs_of(spark, [f"{prose(1, 30)} {long} {prose(2, 30)}"]), {"own": long}).collect()
    assert [(r.license, r.share, r.first_word) for r in own] == [("own", 1.0, 30)]


def test_licenses_equal_a_search_of_every_stretch(spark):
    """Damaged notices, made up for this test, against a count of their word pairs in every stretch of the text."""
    notices = {name: " ".join(prose(500 + i, n).replace(".", "").split()) for i, (name, n) in enumerate([("short", 7), ("middle", 24), ("long", 90)])}
    texts = []
    for i, notice in enumerate(list(notices.values()) * 12):
        words = [w if zlib.crc32(f"{i}.{k}".encode()) % 100 >= i // 3 else "other" for k, w in enumerate(notice.split())]
        texts.append(" ".join([prose(i, 30), *words, prose(i + 50, 30)]).replace(".", ""))
    wanted = set()
    for name, notice in notices.items():
        given = notice.split()
        pairs = set(zip(given, given[1:]))
        reach = max(23, (len(given) - 1) * 5 // 4)
        for doc_id, text in enumerate(texts):
            found = list(zip(text.split(), text.split()[1:]))
            if max(len(pairs & set(found[at : at + reach])) for at in range(len(found))) >= 0.8 * len(pairs):
                wanted.add((doc_id, name))
    assert 12 < len(wanted) < 36 and {(r.doc_id, r.license) for r in license_notices(docs_of(spark, texts), notices).collect()} == wanted


def test_grammar_weighs_context():
    model = ToxicityModel()
    plain, aimed, negated, reported = (sum(model.clause_weights(t)) for t in ("an idiot", "you idiot", "not an idiot", "wrote idiot"))
    assert aimed > plain > reported > negated > 0
    assert model.clause_weights("I will find you and hurt you") and not model.clause_weights("beat the eggs in a quiet garden")


def test_toxicity_on_held_out_labels(spark):
    root = os.environ["TEST_DATA_DIR"]
    docs, labels = (spark.read.parquet(f"{root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    marked = docs.select("doc_id", "text").join(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(marked.where(held), fit_toxicity(marked.where(~held))).join(labels, "doc_id")
    assert scored.where("(score >= 0.5) = (toxic = 1)").count() >= 0.93 * scored.count()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: a chain of three, a cycle, a call without result, a result without call, and wrong arguments.
    messages = spark.createDataFrame(
        [
            (1, 5, "call", "c", "b", "search", '{"limit": 2, "query": "x"}', None), (1, 1, "call", "a", None, "search", '{"query":"q"}', None),
            (1, 3, "call", "b", "a", "search", '{"query": 5}', None), (1, 2, "result", "a", None, None, None, "found"),
            (1, 6, "result", "c", None, None, None, "more"), (1, 7, "result", "z", None, None, None, "lost"),
            (2, 1, "call", "p", "q", "search", "{}", None), (2, 2, "call", "q", "p", "other", "[1]", None), (2, 3, "call", None, None, "search", None, None),
        ],
        "conv_id long, turn long, role string, call_id string, after_call_id string, tool string, arguments string, text string",
    )
    schemas = spark.createDataFrame([("search", "query", "string", True), ("search", "limit", "integer", False)], "tool string, parameter string, type string, required boolean")
    rows = link_tool_calls(messages, schemas).collect()
    found = {(r.conv_id, r.call_id): (r.depth, r.status, r.problems) for r in rows}
    assert found[1, "a"] == (0, "linked", []) and found[1, "c"] == (2, "linked", [])
    assert found[1, "b"] == (1, "invalid", ["type:query"]) and found[1, "z"][1] == "no_call"
    assert found[2, "p"] == (None, "invalid", ["missing:query"]) and found[2, "q"] == (None, "invalid", ["not_an_object"])
    assert next(r.message for r in rows if r.call_id == "c") == '{"arguments":{"limit":2,"query":"x"},"id":"c","result":"more","tool":"search"}'
