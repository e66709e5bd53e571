"""License notices in documents, found by MinHash bands and verified by exact containment, as SQL expressions only.

A text's word pairs that stand in any known notice are kept with their places.
Overlapping windows, sized to each notice, retrieve it by bands of MinHashes.
A notice is stated where a stretch of text, little longer than the notice, has
enough of its pairs. This is counted exactly, for notices of any length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsight.llm.texts import id_and_text
from termsight.session import materialize

_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    'the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'
)
_MPL_HEADER = (
    'This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not '
    'distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.'
)
_GNU_HEADER = (
    'you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free '
    'Software Foundation; either version {} of the License, or (at your option) any later version.'
)
_MIT_TEXT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    'rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit '
    'persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice '
    'and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS '
    'PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    'MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT '
    'HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, '
    'ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.'
)
_ISC_TEXT = (
    'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby '
    'granted, provided that the above copyright notice and this permission notice appear in all copies.'
)
_BSD_CONDITIONS = (
    'Redistribution and use in source and binary forms, with or without modification, are permitted provided that the '
    'following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of '
    'conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, '
    'this list of conditions and the following disclaimer in the documentation and/or other materials provided with the '
    'distribution.'
)
_BSD_NAMES = (
    '3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote '
    'products derived from this software without specific prior written permission.'
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    'INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE '
    'DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, '
    'SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR '
    'SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, '
    'WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE '
    'OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.'
)

# The notices by which texts state their license: short ones, usual file headers and full texts.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", _APACHE_HEADER),
    "MIT": ("Released under the MIT License", _MIT_TEXT),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2", _GNU_HEADER.format("General", "2")),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3", _GNU_HEADER.format("General", "3")),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3", _GNU_HEADER.format("Lesser General", "3")),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3", _GNU_HEADER.format("Affero General", "3")),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", _MPL_HEADER),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license", f"{_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",),
    "CC0-1.0": ("Released into the public domain under CC0 1.0",),
    "LGPL-2.1": ("This work is licensed under the GNU Lesser General Public License, version 2.1", _GNU_HEADER.format("Lesser General", "2.1")),
    "BSD-2-Clause": (f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",),
    "ISC": (_ISC_TEXT,),
}

# Word pairs among which a notice must lie: so many at least, or a quarter more than it has.
LEAST_REACH = 23

# A window with four fifths of a notice's pairs misses all bands with a chance of (1 - 0.8²)^12, five in a million.
BANDS = 12
BAND_ROWS = 2


def _shingles(words: str) -> Column:
    """Hashes of a word array's neighbouring pairs."""
    return F.expr(f"slice(transform({words}, (w, i) -> xxhash64(w, get({words}, i + 1))), 1, greatest(0, size({words}) - 1))")


def _plain_words(text: str) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def template_table(spark: SparkSession, templates: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """One row for each notice: license, its distinct ``pairs``, and ``reach``, the word pairs among which they must lie."""
    notices = [(name, n) for name, given in templates.items() for n in ([given] if isinstance(given, str) else given)]
    rows = spark.createDataFrame(notices, "license string, notice string").select("license", _plain_words("notice").alias("words"))
    shingled = rows.select("license", _shingles("words").alias("shingles")).where("size(shingles) > 0")
    return shingled.select(
        "license", F.array_distinct("shingles").alias("pairs"), F.expr(f"greatest({LEAST_REACH}, size(shingles) * 5 div 4)").alias("reach")
    )


def notice_bands(known: DataFrame) -> DataFrame:
    """notice, reach, band, row and pair: for each row of each band, the pair of the notice with the smallest hash.

    Among the pairs that a window shares with the notice, the smallest is the
    same exactly if the window has this pair. So other words in the window,
    such as a second license beside the first, don't keep a band from matching.
    """
    smallest = f"""transform(sequence(0, {BANDS * BAND_ROWS - 1}),
        seed -> array_min(transform(pairs, p -> struct(xxhash64(p, seed) AS hash, p AS pair))).pair)"""
    rows = known.select("notice", "reach", F.posexplode(F.expr(smallest)).alias("seed", "pair"))
    return rows.select("notice", "reach", "pair", F.expr(f"seed div {BAND_ROWS}").alias("band"), F.expr(f"seed % {BAND_ROWS}").alias("row"))


def retrieved(hits: DataFrame, bands: DataFrame) -> DataFrame:
    """doc_id and notice where all rows of a band match in one window; each window overlaps half of the next."""
    marks = hits.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.at", "hit.pair")
    placed = marks.join(F.broadcast(bands), "pair").select(
        "doc_id", "notice", "band", "row", F.explode(F.expr("array(at div reach, at div reach - 1)")).alias("window")
    )
    matches = placed.groupBy("doc_id", "notice", "window", "band").agg(F.bit_or(F.expr("shiftleft(1, row)")).alias("rows"))
    return matches.where(F.col("rows") == (1 << BAND_ROWS) - 1).select("doc_id", "notice").distinct()


def license_notices(
    docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None, least_share: float = 0.8, id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each document and license that it states: doc_id, license, share of the notice found, first_word.

    ``templates`` has one or more notices for each license. Case, punctuation
    and white space don't count. Where notices of several licenses cover the
    same words, only the closest is reported. Null and empty texts and rows
    without an id state none; repeated rows state theirs once; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    rows = template_table(spark, templates or TEMPLATES).collect()
    least = [max(1, math.ceil(least_share * len(r.pairs) - 1e-9)) for r in rows]
    known = spark.createDataFrame(
        [(i, r.license, r.pairs, r.reach, least[i]) for i, r in enumerate(rows)],
        "notice int, license string, pairs array<long>, reach long, least int",
    )
    pairs = sorted({p for r in rows for p in r.pairs})
    words = id_and_text(docs, id_col, text_col).select("doc_id", _plain_words("text").alias("words"))
    placed = F.transform(_shingles("words"), lambda s, i: F.when(s.isin(pairs), F.struct(i.cast("long").alias("at"), s.alias("pair"))))
    hits = words.select("doc_id", F.filter(placed, lambda h: h.isNotNull()).alias("hits"))
    # Written unfiltered: a filter here would make Spark split the text again for every word.
    hits = materialize(hits, "license-words")
    candidates = retrieved(hits, notice_bands(known)).join(F.broadcast(known), "notice")
    likely = F.expr("size(array_intersect(hits.pair, pairs)) >= least")
    own = hits.join(candidates, "doc_id").where(likely).withColumn("own", F.expr("filter(hits, h -> array_contains(pairs, h.pair))"))
    # A stretch starts at a pair with enough others within reach.
    starts = own.select(
        "doc_id", "license", "pairs", "least", "reach",
        F.explode(F.expr("""filter(transform(own, (h, i) -> IF(get(own, i + least - 1).at < h.at + reach,
            filter(slice(own, i + 1, int(reach)), g -> g.at < h.at + reach), NULL)), x -> x IS NOT NULL)""")).alias("inside"),
    )
    # It starts and ends as close as it can: its first pair doesn't come again, and nothing follows the last new pair.
    last = "inside[array_max(transform(array_distinct(inside.pair), p -> int(array_position(inside.pair, p)))) - 1].at + 2"
    found = starts.where("size(array_distinct(inside.pair)) >= least AND NOT array_contains(slice(inside.pair, 2, size(inside)), inside[0].pair)").select(
        "doc_id", "license", F.expr("size(array_distinct(inside.pair)) / size(pairs)").alias("share"),
        F.expr("inside[0].at").alias("start"), F.expr(last).alias("end"),
    )
    by_document = found.groupBy("doc_id").agg(F.collect_set(F.struct("share", "start", "end", "license")).alias("found"))
    closest = F.expr("""filter(found, x -> NOT exists(found, y -> y.license != x.license AND y.share > x.share
        AND 2 * (least(x.end, y.end) - greatest(x.start, y.start)) > least(x.end - x.start, y.end - y.start)))""")
    return (
        by_document.select("doc_id", F.explode(closest).alias("x"))
        .groupBy("doc_id", F.col("x.license").alias("license"))
        .agg(F.max("x.share").alias("share"), F.min("x.start").alias("first_word"))
    )
