"""Near-duplicate documents: a chosen-path similarity join over word shingle sets.

Equal sets are merged first. Every remaining set gets a sketch of minwise
tokens. A tree starts with all sets in one node; each node picks a few places
of the sketch and passes every set on to the children named by its tokens
there, so similar sets stay together and others part. Small nodes are compared
exhaustively, large ones by way of a leader that differs from node to node.
Independent trees repeat this until hardly any similar pair can stay apart.
What the sketches find close is confirmed on the full shingle sets. Where a
large node still holds several groups after that, all sets of different groups
are compared, in blocks, so no link between groups depends on the leader.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.llm.components import connected_components
from termsight.llm.texts import id_and_text, map_texts, mix64, shingle_set
from termsight.session import materialize

SKETCH = 64
TREES = 10
# Levels after which a node's sets are compared: most pairs part early, near copies of one text late.
DEPTHS = (5, 10)
# Extra children of a node; with the similarity of a pair it keeps the expected number of shared nodes near one.
EXTRA_BRANCHES = 0.2
# Nodes up to this size are compared exhaustively.
SMALL_NODE = 8
# Blocks of a large node hold about this many sets, or this many shingles if that is reached first.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 16
# Sketches whose estimate lies this far under the threshold are not looked at again: 3 standard errors.
SLACK = 0.14

_ODD = mix64(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFT = np.uint64(32)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The minwise token of a shingle set under each of SKETCH hash functions, as 32-bit numbers."""
    low = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2000):
        hashed = shingles[at : at + 2000] * _ODD[:, None]
        hashed ^= hashed >> _SHIFT
        hashed *= _ODD[:, None]
        low = np.minimum(low, hashed.min(axis=1))
    return (mix64(low) >> _SHIFT).astype("<u4")


def tree_nodes(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, node) for every tree node that a sketch reaches at DEPTHS."""
    n = len(sketches)
    rows = np.tile(np.arange(n), TREES)
    paths = np.repeat(mix64(np.arange(1, TREES + 1, dtype=np.uint64) << _SHIFT), n)
    reached = []
    for level in range(1, DEPTHS[-1] + 1):
        if level <= DEPTHS[0]:
            # The node, not the set, decides where it branches, so that all its sets branch alike.
            more = mix64(paths + np.uint64(level)) >> np.uint64(11) < np.uint64(EXTRA_BRANCHES * (1 << 53))
            rows = np.concatenate([rows, rows[more]])
            paths = np.concatenate([paths, ~paths[more]])
        place = (mix64(paths) % np.uint64(SKETCH)).astype(np.int64)
        paths = mix64(paths ^ mix64(sketches[rows, place].astype(np.uint64) + np.uint64(level << 40)))
        if level in DEPTHS:
            reached.append((rows, paths))
    return np.concatenate([r for r, _ in reached]), np.concatenate([p for _, p in reached])


def _sketches(texts: DataFrame, size: int) -> DataFrame:
    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            for at in range(0, len(batch["doc_id"]), 1000):
                sets = [shingle_set(t, size) for t in batch["text"][at : at + 1000]]
                yield {
                    "doc_id": batch["doc_id"][at : at + 1000],
                    "n_shingles": [len(s) for s in sets],
                    "set_id": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "sketch": [sketch(s).tobytes() if len(s) else None for s in sets],
                }

    return map_texts(texts, rows, "doc_id long, n_shingles long, set_id binary, sketch binary")


def _members(sets: DataFrame) -> DataFrame:
    """(node, doc_id, n, leader) of every set in a node of n > 1 sets."""

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            ids = np.array(batch["doc_id"], np.int64)
            if len(ids):
                row, node = tree_nodes(np.frombuffer(b"".join(batch["sketch"]), "<u4").reshape(-1, SKETCH))
                yield {"node": node.view(np.int64), "doc_id": ids[row]}

    reached = materialize(map_texts(sets.select("doc_id", "sketch"), rows, "node long, doc_id long"), "nodes")
    nodes = reached.groupBy(F.col("node").alias("at")).agg(
        F.count("*").alias("n"), F.expr("min_by(doc_id, xxhash64(doc_id, node))").alias("leader")
    )
    return materialize(reached.join(nodes.where("n > 1"), F.col("node") == F.col("at")).select("node", "doc_id", "n", "leader"), "members")


def _candidates(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """(a, b, closeness) of sets that share a node and whose sketches and sizes allow the similarity; a < b."""
    small = members.where(F.col("n") <= SMALL_NODE).groupBy("node").agg(F.sort_array(F.collect_set("doc_id")).alias("ids"))
    exhaustive = small.select("ids", F.explode("ids").alias("a")).select("a", F.explode("ids").alias("b"))
    led = members.where(F.col("n") > SMALL_NODE).select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
    pairs = exhaustive.unionByName(led).where("a < b").distinct()
    one = sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("sketch").alias("s_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("s_b"))
    sized = pairs.join(one, "a").join(two, "b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))

    def close(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch[s]), "<u4").reshape(-1, SKETCH) for s in ("s_a", "s_b"))
            share = (one == two).mean(axis=1)
            near = np.flatnonzero(share >= percent / 100 - SLACK)
            yield {"a": [batch["a"][i] for i in near], "b": [batch["b"][i] for i in near], "closeness": share[near]}

    return map_texts(sized.select("a", "b", "s_a", "s_b"), close, "a long, b long, closeness double")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are as similar as asked."""

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        last: tuple = (None, None)
        for batch in batches:
            out: dict = {"a": [], "b": []}
            for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
                if last[0] != a:
                    last = (a, shingle_set(text_a, size))
                one, two = last[1], shingle_set(text_b, size)
                common = len(np.intersect1d(one, two, assume_unique=True))
                if 100 * common >= percent * (len(one) + len(two) - common):
                    out["a"].append(a)
                    out["b"].append(b)
            yield out

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")).hint("merge")
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).hint("merge")
    joined = pairs.select("a", "b").join(two, "b").join(one, "a").select("a", "b", "text_a", "text_b")
    return map_texts(joined, rows, "a long, b long")


def links_between(one: list[dict], two: list[dict], percent: int) -> list[tuple[int, int]]:
    """One linked pair for each two groups that are linked between two blocks of sets (doc_id, group, shingles)."""
    sets = [[np.frombuffer(m["shingles"], "<u8") for m in block] for block in (one, two)]
    sizes = [np.array([len(s) for s in block]) for block in sets]
    groups = [np.array([m["group"] for m in block]) for block in (one, two)]
    shared = np.intersect1d(*map(np.concatenate, sets))
    if not len(shared):
        return []
    tables = []
    for block, size in zip(sets, sizes):
        found = np.concatenate(block)
        place = np.minimum(np.searchsorted(shared, found), len(shared) - 1)
        hit = shared[place] == found
        table = np.zeros((len(block), len(shared)), np.float32)
        table[np.repeat(np.arange(len(block)), size)[hit], place[hit]] = 1
        tables.append(table)
    common = tables[0] @ tables[1].T
    linked = 100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)
    pairs = {(groups[0][i], groups[1][j]): (one[i]["doc_id"], two[j]["doc_id"]) for i, j in np.argwhere(linked & (groups[0][:, None] != groups[1]))}
    return list(pairs.values())


def _links_across_groups(sets: DataFrame, members: DataFrame, groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between different groups that meet in a large node.

    The sets outside a node's main group are compared with all others, on
    their full shingles. Blocks bound what a task holds, and a hot node's
    blocks spread over many tasks.
    """
    grouped = sets.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("group")
    )
    large = members.where(F.col("n") > SMALL_NODE).select("node", "doc_id").join(grouped, "doc_id")
    mixed = (
        large.groupBy("node", "group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
        .groupBy(F.col("node").alias("at"))
        .agg(
            F.max_by("group", "n").alias("main"), F.count("*").alias("groups"),
            F.ceil(F.greatest(F.sum("n") / BLOCK_SETS, F.sum("shingles") / BLOCK_SHINGLES)).alias("blocks"),
        )
        .where("groups > 1")
    )
    placed = materialize(
        large.join(mixed, F.col("node") == F.col("at")).select(
            "node", "doc_id", "group", (F.col("group") == F.col("main")).alias("in_main"), F.expr("pmod(xxhash64(doc_id), blocks)").alias("block")
        ),
        "mixed-nodes",
    )

    def shingles(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            yield {"id": batch["doc_id"], "shingles": [shingle_set(t, size).tobytes() for t in batch["text"]]}

    wanted = texts.join(placed.select("doc_id").distinct(), "doc_id")
    blocks = materialize(
        placed.join(map_texts(wanted, shingles, "id long, shingles binary"), F.col("doc_id") == F.col("id"))
        .groupBy("node", "in_main", "block").agg(F.collect_list(F.struct("doc_id", "group", "shingles")).alias("sets")),
        "blocks",
    )

    def compare(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found = [pair for one, two in zip(batch["one"], batch["two"]) for pair in links_between(one, two, percent)]
            yield {"a": [a for a, _ in found], "b": [b for _, b in found]}

    one = blocks.where("NOT in_main").select("node", F.col("block").alias("block_one"), F.col("sets").alias("one"))
    two = blocks.select("node", "in_main", "block", F.col("sets").alias("two"))
    met = one.join(two, "node").where("in_main OR block_one <= block").select("one", "two")
    return map_texts(met, compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_shingles (set size) and component_id, the smallest id that links reach.

    Two documents are linked when 100 times their common shingles is at least
    ``percent`` times all their shingles. Texts without words (null, empty,
    blank) have no shingles and no links. Rows with one id count as one
    document; rows without an id keep a null component. An empty table gives
    an empty result.
    """
    texts = id_and_text(docs, id_col, text_col)
    sketched = materialize(_sketches(texts, shingle_words), "sketches")
    found = sketched.where("set_id IS NOT NULL AND doc_id IS NOT NULL")
    equal = materialize(found.groupBy("set_id").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    firsts = equal.select(F.col("first_id").alias("doc_id")).distinct()
    sets = materialize(found.join(firsts, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "sketch"), "sets")
    members = _members(sets)
    pairs = materialize(_candidates(sets, members, percent), "close-pairs")
    # Whole texts are shuffled once, to pick out those that any comparison needs. Their ids grow with the documents, so
    # they are merged, never broadcast, whatever their number.
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).unionByName(members.where(F.col("n") > SMALL_NODE).select("doc_id"))
    near = materialize(texts.join(needed.distinct().hint("merge"), "doc_id").dropDuplicates(["doc_id"]), "near-texts")

    # A set's closest partner settles most groups; only pairs that still lie in two groups need a look of their own.
    closest = pairs.groupBy("b").agg(F.expr("max_by(a, closeness)").alias("a"))
    links = materialize(_confirmed(closest, near, shingle_words, percent), "links")
    groups = connected_components(links)
    one = groups.select(F.col("node").alias("a"), F.col("component").alias("group_a"))
    two = groups.select(F.col("node").alias("b"), F.col("component").alias("group_b"))
    open_pairs = (
        pairs.join(closest.select("a", "b"), ["a", "b"], "left_anti")
        .join(one, "a", "left").join(two, "b", "left")
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    )
    links = links.unionByName(_confirmed(open_pairs, near, shingle_words, percent)).unionByName(
        _links_across_groups(sets, members, groups, near, shingle_words, percent)
    )
    same = found.join(equal, "set_id").where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(materialize(links, "links"))
    joined = (
        same.join(groups, F.col("b") == F.col("node"), "left")
        .select(F.col("a").alias("node"), F.coalesce("component", "b").alias("component"))
        .unionByName(groups)
        .groupBy("node").agg(F.min("component").alias("component"))
    )
    return sketched.join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
