"""The trie of shared conversation openings, with totals over every subtree.

Conversations that start with the same turns share these turns' nodes, so a
prompt cache keeps them once. A node is known by a 128-bit digest of its turns;
texts are hashed where they are read and never shuffled.

Subtree totals move up by time-forward processing: nodes are sorted by falling
depth, and each sends its totals to its parent through a priority queue that
spills to disk. Nodes with many conversations, of which there are few, form the
top of the trie; what hangs below them is cut into shards that are worked on
in parallel, and the totals of the shards' roots are then passed up through
the top in the same way.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsight.llm.texts import map_texts
from termsight.session import materialize

# The most nodes of the top of the trie, which one task works on and which may be broadcast.
TOP_NODES = 10_000
# Messages to parents that a queue keeps in memory, and how many of them are read back from disk at once.
QUEUED_MESSAGES = 200_000
READ_BACK = 5_000


class SpillingQueue:
    """A priority queue of tuples, least first, that keeps about ``limit`` of them in memory.

    The others lie in sorted runs in unnamed files, which only this task reads
    and which vanish with it; a repeated task makes its own.
    """

    def __init__(self, limit: int = QUEUED_MESSAGES):
        self.limit = limit
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []  # the least tuple of each run, the run's number, and the rest of the run

    def push(self, item: tuple) -> None:
        heappush(self.heap, item)
        if len(self.heap) > self.limit:
            self._spill()

    def _spill(self) -> None:
        file = tempfile.TemporaryFile()
        self.heap.sort()
        parts = range(0, len(self.heap), READ_BACK)
        for at in parts:
            pickle.dump(self.heap[at : at + READ_BACK], file)
        file.seek(0)
        run = (item for _ in parts for item in pickle.load(file))
        heappush(self.runs, (next(run), id(run), run))
        self.heap = []

    def least(self) -> tuple | None:
        """The least tuple, which stays in the queue."""
        heads = [*self.heap[:1], *(run[0] for run in self.runs[:1])]
        return min(heads) if heads else None

    def pop(self) -> tuple:
        if not self.runs or (self.heap and self.heap[0] <= self.runs[0][0]):
            return heappop(self.heap)
        item, number, run = heappop(self.runs)
        if (following := next(run, None)) is not None:
            heappush(self.runs, (following, number, run))
        return item


def _digest(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth: the node's digest (a, b), its parent's, the last text's bytes, and if it ends there."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    steps = turns.select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text")).select(
        "conv_id", F.lit(1).alias("said"), "turn", _digest(1, "role", "text").alias("one"), _digest(2, "role", "text").alias("two"),
        F.octet_length("text").cast("long").alias("n_bytes"),
    )
    start = conversations.select(F.col("conv_id").cast("long")).distinct().withColumns({"said": F.lit(0), "n_bytes": F.lit(0).cast("long")})
    in_order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "one", "two")
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    return (
        steps.unionByName(start, allowMissingColumns=True)
        .where("conv_id IS NOT NULL")
        .withColumn("depth", F.row_number().over(in_order).cast("long") - 1)
        # A turn's digest depends on its depth, so the digests of a prefix can be combined in any order.
        .withColumns({"one": _digest(3, "one", "depth"), "two": _digest(4, "two", "depth")})
        .withColumns({"a": F.bit_xor("one").over(by_depth), "b": F.bit_xor("two").over(by_depth)})
        .select(
            "conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("one")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("two")).alias("parent_b"),
            "n_bytes", F.lead("depth").over(by_depth).isNull().alias("ends"),
        )
    )


NODES = "depth long, a long, b long, parent_a long, parent_b long, conv_id long, n_convs long"
TOTALS = "n_children long, n_leaves long, saved_tokens long"


def _pass_up(nodes: DataFrame) -> DataFrame:
    """The nodes of every partition with their totals over the subtree, and parent_conv_id where the parent is there too.

    Each node brings the totals of what hangs below it elsewhere, and what it
    saves itself. Partitions are sorted by falling depth, then digest.
    """
    names = [part.split()[0] for part in f"{NODES}, {TOTALS}, parent_conv_id long".split(", ")]

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        queue, out = SpillingQueue(), []

        def send_on(before: tuple | None, parent_conv_id: int | None) -> tuple[int, int, int]:
            """Take the messages to one parent, or to all before it, out of the queue; give their number and totals."""
            children = leaves = saved = 0
            while (message := queue.least()) is not None and (before is None or message[0] <= before):
                row = queue.pop()[1]
                out.append((*row, parent_conv_id))
                children, leaves, saved = children + 1, leaves + row[8], saved + row[9]
            return children, leaves, saved

        for batch in batches:
            for depth, a, b, parent_a, parent_b, conv_id, n_convs, children, leaves, saved in zip(*(batch[n] for n in names[:-1])):
                at = (-depth, a, b)
                # Messages to nodes that would have come before this one: their parents are in the top.
                send_on((-depth, a, b - 1), None)
                below = send_on(at, conv_id)
                children, leaves, saved = children + below[0], leaves + below[1], saved + below[2]
                queue.push(((1 - depth, parent_a, parent_b), (depth, a, b, parent_a, parent_b, conv_id, n_convs, children, leaves or 1, saved)))
            yield dict(zip(names, map(list, zip(*out)))) if out else {n: [] for n in names}
            out.clear()
        send_on(None, None)
        yield dict(zip(names, map(list, zip(*out)))) if out else {n: [] for n in names}

    return map_texts(nodes.select(names[:-1]), run, f"{NODES}, {TOTALS}, parent_conv_id long")


def _end_digests(paths: DataFrame) -> DataFrame:
    """(a, b, ends_sha256) of every node where conversations end: the digest of their ids, ascending and joined by commas.

    Ids are joined in ranges first; a digest reads its ranges one after the
    other, so no list of all conversations of a node is ever held.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ranges = paths.where("ends").groupBy("a", "b", F.shiftright("conv_id", 16).alias("range")).agg(ids.alias("ids"))

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            out: dict = {"a": [], "b": [], "ends_sha256": []}
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if node == (a, b):
                    digest.update(f",{ids}".encode())
                    continue
                if node:
                    _append(out, *node, digest.hexdigest())
                node, digest = (a, b), hashlib.sha256(ids.encode())
            yield out
        if node:
            yield {"a": [node[0]], "b": [node[1]], "ends_sha256": [digest.hexdigest()]}

    in_order = ranges.repartition("a", "b").sortWithinPartitions("a", "b", "range").select("a", "b", "ids")
    return map_texts(in_order, run, "a long, b long, ends_sha256 string")


def _append(columns: dict, *row) -> None:
    for column, value in zip(columns.values(), row):
        column.append(value)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, top_nodes: int = TOP_NODES) -> DataFrame:
    """One row per distinct opening (sequence of first turns) of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` has the
    conv_id of every conversation, and is only needed if some have no turns.
    Returns conv_id (the smallest that starts so), depth (its turns),
    parent_conv_id (conv_id of the opening without its last turn), n_convs
    (conversations that start so), n_children, n_leaves (openings in the
    subtree that nothing continues), saved_tokens (over the subtree, the bytes
    of each last text that need not be stored again) and ends_sha256 (digest of
    the ids of conversations that end there).

    A null role or text counts as empty. Turns without a number come first;
    turns with the same number are put in an order that depends on their
    content alone, and repeated rows are repeated turns. Rows without a conv_id
    are left out. An empty table gives no rows. A conversation's turns are
    numbered in one task, as a stream.
    """
    paths = materialize(_paths(turns, turns if conversations is None else conversations), "openings")
    node = ["a", "b"]
    # Fewer than top_nodes nodes can have more than this many conversations, as every row counts for one node.
    few = paths.count() // top_nodes
    own = (F.col("n_convs") - 1) * F.col("n_bytes")
    nodes = paths.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.first(c).alias(c) for c in ("depth", "parent_a", "parent_b", "n_bytes")),
    ).withColumns({"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long"), "saved_tokens": own}).drop("n_bytes")
    nodes = materialize(nodes, "opening-nodes")
    top = nodes.where(F.col("n_convs") > few)
    # A conversation's first node below the top is the root of the shard that all its later nodes belong to.
    shards = (
        paths.join(F.broadcast(top.select(*node)), node, "left_anti")
        .groupBy("conv_id").agg(F.min_by(F.struct(*node), "depth").alias("shard"))
    )
    below = nodes.where(F.col("n_convs") <= few).join(shards, "conv_id").repartition("shard.a", "shard.b")
    below = materialize(_pass_up(below.sortWithinPartitions(F.desc("depth"), *node)), "opening-totals")

    arriving = (
        below.where("parent_conv_id IS NULL").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
        .agg(F.count("*").alias("more_children"), F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
    )
    top_totals = top.join(arriving, node, "left").withColumns({
        "n_children": F.coalesce("more_children", "n_children"), "n_leaves": F.coalesce("more_leaves", "n_leaves"),
        "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0)),
    })
    top_totals = _pass_up(top_totals.repartition(1).sortWithinPartitions(F.desc("depth"), *node))
    parents = top.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("top_conv_id"))
    below = below.join(F.broadcast(parents), ["parent_a", "parent_b"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
    return (
        below.drop("top_conv_id").unionByName(top_totals)
        .join(_end_digests(paths), node, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
