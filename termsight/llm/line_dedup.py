"""Incremental, reversible removal of lines that several documents share.

The index has three parts. ``references`` holds which document has which line,
``counts`` the exact number of documents of each line and the smallest id among
them, its keeper. Cuckoo filters, one for each shard of the digests, tell in a
few bytes a line which lines of new documents may be known. Only those are looked
up in the exact tables; all others are new and simply appended. Deleting documents takes their references back, so a line whose
keeper goes passes to the next document, as if the deleted ones had never come.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsight.llm.cuckoo import CuckooFilter
from termsight.llm.texts import id_and_text, map_texts
from termsight.session import materialize

# Distinct lines for which an index plans one filter shard, and the fewest shards. At twice as many lines it is dealt anew.
SHARD_LINES = 50_000
LEAST_SHARDS = 16


def line_digests(text: str | None, least: int) -> list[bytes | None]:
    """For each line its key's 128-bit digest; None for keys of fewer than ``least`` code points.

    A key is the line without ASCII white space at its ends, A-Z lower-cased.
    """
    out: list[bytes | None] = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        key = line.strip().lower()
        long_enough = len(key) >= least and (len(key) >= 4 * least or len(key.decode("utf-8", "surrogatepass")) >= least)
        out.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return out


@dataclass(frozen=True)
class LineIndex:
    """references (digest, doc_id); counts (digest, n_documents, keeper); filters (shard, cuckoo) over ``shards`` shards."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def _references(docs: DataFrame, least: int) -> DataFrame:
    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found = [
                (digest, doc_id)
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                if doc_id is not None
                for digest in {d for d in line_digests(text, least) if d}
            ]
            yield {"digest": [x[0] for x in found], "doc_id": [x[1] for x in found]}

    return map_texts(docs, rows, "digest binary, doc_id long")


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("digest").agg(F.count("*").alias("n_documents"), F.min("doc_id").alias("keeper"))


def _shard(shards: int) -> Column:
    return (F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % shards).cast("int").alias("shard")


def _key(digest: bytes) -> int:
    return int.from_bytes(digest[8:], "little")


def _probe(counts: DataFrame, filters: DataFrame | None, shards: int) -> DataFrame:
    """Pass each line through its shard's filter: ``seen`` says whether it may be known; those not seen are added to it.

    One more row for each shard, without a digest, holds the new filter.
    """

    def shard(key: tuple, lines: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        cuckoo = CuckooFilter(old["cuckoo"].iloc[0] if len(old) else None, expected=len(lines))
        keys = [_key(d) for d in lines["digest"]]
        seen = [k in cuckoo for k in keys]
        for k, known in zip(keys, seen):
            if not known:
                cuckoo.add(k)
        out = lines.assign(seen=seen, cuckoo=None)[["shard", "digest", "n_documents", "keeper", "seen", "cuckoo"]]
        state = pd.DataFrame({"shard": [key[0]], "digest": [None], "n_documents": [0], "keeper": [0], "seen": [False],
                              "cuckoo": [cuckoo.to_bytes()]})
        return pd.concat([out, state], ignore_index=True) if len(out) else state

    lines = counts.select("*", _shard(shards))
    if filters is None:
        filters = lines.sparkSession.createDataFrame([], "shard int, cuckoo binary")
    schema = "shard int, digest binary, n_documents long, keeper long, seen boolean, cuckoo binary"
    return lines.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(shard, schema)


def _changed(filters: DataFrame | None, digests: DataFrame, shards: int, change: Callable[[CuckooFilter, int], None]) -> DataFrame:
    """The filters after ``change`` for each digest, written out; without ``filters``, new ones."""

    def shard(key: tuple, lines: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        cuckoo = CuckooFilter(old["cuckoo"].iloc[0] if len(old) else None, expected=len(lines))
        for digest in lines["digest"]:
            change(cuckoo, _key(digest))
        return pd.DataFrame({"shard": [key[0]], "cuckoo": [cuckoo.to_bytes()]})

    lines = digests.select(_shard(shards), "digest")
    if filters is None:
        filters = lines.sparkSession.createDataFrame([], "shard int, cuckoo binary")
    return materialize(lines.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(shard, "shard int, cuckoo binary"), "line-filters")


def add_documents(
    docs: DataFrame, index: LineIndex | None = None, least: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> LineIndex:
    """The index with the lines of ``docs``; without ``index``, a new one.

    Null and empty texts have no line long enough to count. Documents without
    an id are not indexed. Repeated rows, and documents that the index already
    holds, count once.
    """
    new = _references(id_and_text(docs, id_col, text_col), least).dropDuplicates(["digest", "doc_id"])
    new = materialize(new, "line-references")
    n_lines = new.count() + (index.counts.count() if index else 0)
    shards, filters = max(LEAST_SHARDS, n_lines // SHARD_LINES), None
    if index and shards < 2 * index.shards:
        shards, filters = index.shards, index.filters
    elif index:
        filters = _changed(None, index.counts, shards, CuckooFilter.add)
    probed = materialize(_probe(_counted(new), filters, shards), "line-counts")
    changed = probed.where("digest IS NULL").select("shard", "cuckoo")
    fresh = probed.where("digest IS NOT NULL AND NOT seen").select("digest", "n_documents", "keeper")
    if index is None:
        return LineIndex(new, fresh, changed, shards)

    # Only lines that the filters know are looked up. They are the build side of each join, so a small addition moves no index rows.
    seen = probed.where("seen").select("digest")
    met = materialize(index.counts.join(seen, "digest", "left_semi"), "line-counts")
    suspects = new.join(seen, "digest", "left_semi")
    again = materialize(index.references.join(suspects, ["digest", "doc_id"], "left_semi"), "line-references")
    more = _counted(suspects.join(again, ["digest", "doc_id"], "left_anti")).toDF("digest", "more", "other")
    merged = met.join(more, "digest", "full_outer").select(
        "digest",
        (F.coalesce("n_documents", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("n_documents"),
        F.least("keeper", "other").alias("keeper"),
    )
    counts = index.counts.join(met.select("digest"), "digest", "left_anti").unionByName(merged).unionByName(fresh)
    # Each line has a fingerprint of its own, so that taking one line out leaves the others known.
    mistaken = seen.join(met, "digest", "left_anti")
    untouched = filters.join(changed, "shard", "left_anti")
    return LineIndex(
        index.references.unionByName(new.join(again, ["digest", "doc_id"], "left_anti")),
        materialize(counts, "line-counts"),
        _changed(changed.unionByName(untouched), mistaken, shards, CuckooFilter.add),
        shards,
    )


def index_in_parts(docs: DataFrame, parts: int = 2, least: int = 10, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """A new index of ``docs``, added in ``parts`` dealt by a hash of the id.

    The result is that of adding all at once. Each step shuffles only its own
    part, and of the lines before it looks up only those that the filters know.
    """
    part = F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(parts))
    index = None
    for i in range(parts):
        index = add_documents(docs.where(part == i), index, least, id_col, text_col)
    return index


def delete_documents(index: LineIndex, ids: DataFrame, id_col: str = "doc_id") -> LineIndex:
    """The index as if the documents with these ids had never been added."""
    gone = ids.select(F.col(id_col).cast("long").alias("doc_id")).distinct()
    touched = index.references.join(gone, "doc_id", "left_semi").select("digest").distinct()
    references = materialize(index.references.join(gone, "doc_id", "left_anti"), "line-references")
    recounted = materialize(
        touched.join(_counted(references), "digest", "left").select("digest", "n_documents", "keeper"), "line-counts"
    )

    lost = recounted.where("n_documents IS NULL")
    filters = _changed(index.filters, lost, index.shards, CuckooFilter.remove)
    counts = index.counts.join(touched, "digest", "left_anti").unionByName(recounted.where("n_documents IS NOT NULL"))
    return LineIndex(references, materialize(counts, "line-counts"), filters, index.shards)


def _without(least: int):
    """A column function of text and dropped digests: what stays of the text, and how many lines there were and went."""

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for text, drop in zip(texts, dropped):
            lines = (text or "").split("\n")
            stay = lines
            if drop is not None and len(drop):
                gone = set(drop)
                stay = [line for line, digest in zip(lines, line_digests(text, least)) if digest not in gone]
            out.append(("\n".join(stay), len(lines), len(lines) - len(stay)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return kept


def drop_shared_lines(
    docs: DataFrame, index: LineIndex, least: int = 10, id_col: str = "doc_id", text_col: str = "text", report: str = "lines"
) -> DataFrame:
    """``docs`` with shared lines taken out of its text, and a struct ``report`` of n_lines and n_dropped.

    A line that at least two indexed documents hold stays only in the one with
    the smallest id, every time it stands there. A null text counts as one
    empty line. Documents without an id keep all lines. A column that is
    already named ``report`` is replaced.
    """
    shared = index.counts.where("n_documents > 1")
    dropped = (
        index.references.join(shared, "digest")
        .where("doc_id != keeper")
        .groupBy("doc_id")
        .agg(F.collect_list("digest").alias("dropped"))
    )
    # The table's own columns stay in one struct, so that none can clash with the others.
    rows = docs.drop(report).select(F.struct("*").alias("row"))
    kept = rows.join(dropped, F.col("row").getField(id_col) == F.col("doc_id"), "left").select(
        "row", _without(least)(F.col("row").getField(text_col), "dropped").alias("kept")
    )
    own = [F.col("kept.text" if c == text_col else f"row.`{c}`").alias(c) for c in rows.schema["row"].dataType.names]
    return kept.select(*own, F.struct("kept.n_lines", "kept.n_dropped").alias(report))
