"""Finds licence texts and notices by the word pairs that they share with known ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Full texts of short licences; headers, opening words and common one-sentence notices of all.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
        """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
        TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION""",
    ],
    "BSD-2-Clause": [f"{_BSD_TERMS}\n{_BSD_WARRANTY}"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        f"{_BSD_TERMS}\n{_BSD_NAMES}\n{_BSD_WARRANTY}",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
        any later version.""",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version.""",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
        USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
        IN THE SOFTWARE.""",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ],
    "all rights reserved": ["All rights reserved."],
}


def _words(text: Column) -> Column:
    """The words in lower case and without punctuation."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(words: Column) -> Column:
    """All pairs of neighbouring words."""
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.concat_ws(" ", a, b))


def _anchors(docs: DataFrame, notices: Mapping[str, Sequence[str]], percent: int) -> DataFrame:
    """The pairs by which notices are looked up, with their ``place`` in the notice.

    A match holds ``needed`` of a notice's pairs at least, so it can't miss all of any
    ``size - needed + 1``. The longest pairs are taken, as they are rare in other texts.
    """
    texts = [F.struct(F.lit(name).alias("licence"), F.lit(text).alias("notice"))
             for name, versions in sorted(notices.items()) for text in versions]
    known = (docs.sparkSession.range(1).select(F.explode(F.array(*texts)).alias("t"))
             .select("t.licence", _words(F.col("t.notice")).alias("words")).filter(F.size("words") > 1)
             .select("licence", F.size("words").alias("length"), _pairs(F.col("words")).alias("all"))
             .withColumn("known", F.array_distinct("all"))
             .withColumn("needed", F.ceil(F.size("known") * F.lit(percent) / (200 - percent)).cast("int")))
    by_length = F.transform(F.array_sort(F.transform("known", lambda p: F.struct(-F.length(p), p.alias("pair")))),
                            lambda x: x["pair"])
    return (known.withColumn("rare", F.slice(by_length, 1, F.size("known") - F.col("needed") + 1))
            .select("licence", "length", "known", "needed", "rare", F.posexplode("all").alias("place", "anchor"))
            .filter(F.array_contains("rare", F.col("anchor"))).drop("rare"))


def find_licences(docs: DataFrame, notices: Mapping[str, Sequence[str]] | None = None,
                  percent: int = 80) -> DataFrame:
    """Licences named in a document: ``doc_id``, ``licence``, ``dice`` (the best match) and ``n_words``.

    A notice may stand anywhere, within a line or over several. Windows as long as the notice
    are laid where one of its rarer word pairs stands in its place, and match if the Dice
    coefficient of both sets of word pairs is ``percent`` % or more. Notices with too many
    pairs for a text are not compared with it. Similar licences match the same words, so each
    word goes to the best window over it (then the longest, the first by name and by place),
    and a window counts only if at least half of its words go to its licence. ``n_words``
    says how many words went to the windows that count.

    Documents without a notice have no row, nor have null and empty texts. Repeated rows
    count once, and different texts that share a ``doc_id`` are taken together.
    """
    anchors = _anchors(docs, notices or NOTICES, percent)  # no more rows than the notices have words
    part, rare = anchors.agg(F.coalesce(F.max("length"), F.lit(1)), F.collect_set("anchor")).first()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                        _pairs(_words(F.col("text"))).alias("pairs"))
    # parts as long as the longest notice, each with its neighbours, so that no row holds a whole text
    starts = F.sequence(F.lit(0), F.greatest(F.size("pairs") - 1, F.lit(0)), F.lit(part))
    parts = (texts.select("doc_id", "text_key", F.explode(F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.greatest(s - part, F.lit(0)).alias("before"), F.slice("pairs", s + 1, part).alias("own"),
        F.slice("pairs", F.greatest(s - part, F.lit(0)) + 1, 3 * part).alias("pairs")))).alias("part"))
        .select("doc_id", "text_key", "part.*").filter(F.arrays_overlap("own", F.lit(rare).cast("array<string>"))))
    at = F.col("start") + F.col("at") - F.col("place")
    start = F.greatest(at, F.lit(0))
    end = F.least(at + F.col("length"), F.col("before") + F.size("pairs") + 1)
    windows = (parts.select("doc_id", "text_key", "start", "before", "pairs", F.posexplode("own").alias("at", "anchor"))
               .join(F.broadcast(anchors), "anchor").filter(F.size("pairs") >= F.col("needed"))
               .select("doc_id", "text_key", "licence", "known", start.alias("start"), end.alias("end"),
                       F.array_distinct(F.slice("pairs", start - F.col("before") + 1, end - start - 1)).alias("own")))
    dice = 2 * F.size(F.array_intersect("own", "known")) / (F.size("own") + F.size("known"))
    found = (windows.select("doc_id", "text_key", "licence", "start", "end", dice.alias("dice"))
             .filter(F.col("dice") * 100 >= percent).distinct())
    window = F.struct((-F.col("dice")).alias("less"), (F.col("start") - F.col("end")).alias("shorter"), "licence", "start")
    covered = found.select("doc_id", "text_key", window.alias("window"),
                           F.explode(F.sequence("start", F.col("end") - 1)).alias("word"))
    best = F.min("window").over(Window.partitionBy("doc_id", "text_key", "word"))
    return (covered.withColumn("best", best).groupBy("doc_id", "text_key", "window")
            .agg(F.count_if(F.col("best.licence") == F.col("window.licence")).alias("held"),
                 F.count_if(F.col("best") == F.col("window")).alias("n"))
            .filter(2 * F.col("held") >= -F.col("window.shorter"))
            .groupBy("doc_id", "window.licence").agg((-F.min("window.less")).alias("dice"), F.sum("n").alias("n_words")))
