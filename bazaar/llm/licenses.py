"""License mentions in documents: fixed phrases, and notices found by containment."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.text import PLAIN_WORD, lower_ascii, words

# A phrase whose words stand in a row names the license.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nc": "Attribution-NonCommercial",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
GNU = {"gpl": "GNU General", "lgpl": "GNU Lesser General", "agpl": "GNU Affero General"}
# Sentences of common licenses and their notices, from the opening to the disclaimer.
# Words between asterisks name the license and may not be missing.
NOTICES = {
    "apache-2.0": (
        "Licensed under the *Apache* License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
        "Licensed under the *Apache* License, Version *2*.0.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation",
        "This software is provided by the copyright holders and contributors as is and any express or implied warranties, including, but not limited to, the implied warranties of merchantability",
    ),
    "epl-2.0": ("Licensed under the *Eclipse* Public License, version *2*.0.",),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability",
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2*.0.",
        "If a copy of the *MPL* was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Licensed under the *Mozilla* Public License, version *2*.0.",
    ),
}
for _label, _name in GNU.items():
    _named = f"*{_name.removesuffix(' General')}*" + " General" * _name.endswith(" General")
    NOTICES[_label] = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {_named} Public License as published by the Free Software Foundation",
        f"This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {_named} Public License for more details.",
        f"Licensed under the {_named} Public License",
    )
for _label, _name in CREATIVE_COMMONS.items():
    for _version in ("4.0 International", "3.0 Unported", "2.5 Generic", "2.0 Generic"):
        NOTICES[f"cc-{_label}-{_version[:3]}"] = (f"This work is licensed under a *Creative Commons {_name} {_version[:3]}*{_version[3:]} License.",)
    NOTICES[f"cc-{_label}-4.0"] += (f"Licensed under *CC {_label.upper()} 4*.0.",)


def notice_sequence(notice: str) -> list[str]:
    """The words of a notice, as they are told apart in documents."""
    return re.findall(PLAIN_WORD, notice.lower())


def word_frequency(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> dict[str, int]:
    """How often each word of the short vocabulary stands in all texts."""
    known = docs.sparkSession.createDataFrame([(w,) for w in vocabulary], "word string")
    stands = docs.select(F.explode(words(lower_ascii(F.col(text_col)), PLAIN_WORD)).alias("word"))
    counts = stands.join(F.broadcast(known), "word").groupBy("word").count().collect()
    return {w: 0 for w in vocabulary} | {r["word"]: r["count"] for r in counts}


def first_words(ordered: list[str], threshold: float) -> list[str]:
    """The prefix of a notice's words from rare to frequent: a passage that holds enough of them has one of these."""
    return ordered[: len(ordered) + 1 - needed(ordered, threshold)]


def needed(own: list[str], threshold: float) -> int:
    """How many of a notice's distinct words a passage must hold."""
    return -int(-threshold * len(own) // 1)


def _notice_table(notices: list[tuple[str, str]], rarity: list[str], threshold: float) -> Column:
    """What the scan needs to know of every notice, as a constant array.

    `places` are the words of the notice's prefix and where they stand in it.
    Notices are related if they share two thirds of the smaller one's words.
    """

    def constant(values: list, kind: str) -> Column:
        return F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")

    rows, held = [], [{*notice_sequence(text)} for _, text in notices]
    for number, (label, text) in enumerate(notices):
        sequence, own = notice_sequence(text), sorted(held[number], key=rarity.index)
        first = first_words(own, threshold)
        places = [F.struct(F.lit(w).alias("word"), F.lit(i).alias("offset")) for i, w in enumerate(sequence) if w in first]
        rows.append(F.struct(
            F.lit(label).alias("label"), constant(own, "string").alias("words"), constant(first, "string").alias("first"), F.array(*places).alias("places"),
            constant(notice_sequence(" ".join(text.split("*")[1::2])), "string").alias("named"), F.lit(len(sequence)).alias("length"),
            F.lit(needed(own, threshold)).alias("need"), F.lit(number).alias("number"),
            constant([i for i, w in enumerate(held) if 3 * len(w & held[number]) >= 2 * min(len(w), len(held[number]))], "int").alias("related"),
        ))
    return F.array(*rows)


def _held(blocks: Column, text: Column, table: Column, step: int) -> Column:
    """The notices found in each block: label, share, rank, number, related and block.

    Length and prefix filters pick the notices that a block can hold. For those
    the positional filter lines the notice up with each of its prefix words that
    stands in the block, and counts its words in the passage where it would lie,
    a quarter of its length more on either side.
    """

    def most_in_place(n: Column, b: Column, at: Column) -> Column:
        spare = (n["length"] / 4).cast("int") + 1
        block = F.sequence(at * step + 1, F.least(F.size(text), (at + 2) * step))

        def counted(place: Column) -> Column:
            stands = F.when(F.array_contains(b, place["word"]), F.filter(block, lambda i: F.get(text, i - 1) == place["word"]))

            def words_at(i: Column) -> Column:
                passage = F.slice(text, F.greatest(i - place["offset"] - spare, F.lit(1)), n["length"] + 2 * spare)
                return F.when(F.size(F.array_except(n["named"], passage)) == 0, F.size(F.array_intersect(n["words"], passage))).otherwise(0)

            return F.coalesce(F.array_max(F.transform(stands, words_at)), F.lit(0))

        return F.array_max(F.transform(n["places"], counted))

    def in_block(b: Column, at: Column) -> Column:
        near = F.filter(table, lambda n: (
            (F.size(b) >= n["need"]) & F.arrays_overlap(n["first"], b) & (F.size(F.array_except(n["named"], b)) == 0) & (F.size(F.array_intersect(n["words"], b)) >= n["need"])
        ))
        placed = F.transform(near, lambda n: F.struct(n.alias("notice"), most_in_place(n, b, at).alias("held")))
        return F.transform(F.filter(placed, lambda c: c["held"] >= c["notice"]["need"]), lambda c: F.struct(
            c["notice"]["label"].alias("label"), (c["held"] / F.size(c["notice"]["words"])).alias("share"),
            (2 * c["held"] - F.size(c["notice"]["words"])).alias("rank"), c["notice"]["number"].alias("number"), c["notice"]["related"].alias("related"), at.alias("block"),
        ))

    return F.flatten(F.transform(blocks, in_block))


def _most_specific(held: Column) -> Column:
    """The notices without those that a related one outranks in the same block or one that overlaps it.

    The rank is the number of words held less those missing, so of a license
    and its variants the one whose own words stand there wins.
    """
    return F.filter(held, lambda x: ~F.exists(held, lambda y: (y["rank"] > x["rank"]) & (F.abs(y["block"] - x["block"]) <= 1) & F.array_contains(x["related"], y["number"])))


def scan_licenses(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, tuple[str, ...]] = NOTICES,
    threshold: float = 0.8,
) -> DataFrame:
    """License mentions of every whole text: one row per input row.

    Columns: doc_id, n_words, n_phrases (places where a phrase starts),
    first_word and last_word (the first and last such place, words from 0),
    phrase_labels and notice_labels (sorted) and score (1 for a phrase, else
    the best containment).

    A notice is found where a passage little longer than itself holds at least
    `threshold` of its distinct words, and all that name the license; of
    related notices at one place the most specific counts. Candidates are looked
    for in blocks twice as long as the longest notice that start every such
    length, so every passage of a notice's length lies in one.
    Texts without any notice's rarest words are not cut into blocks. Null
    and empty texts have no words and no labels.
    """
    wanted = [(label, text) for label, texts in notices.items() for text in texts]
    vocabulary = sorted({w for _, text in wanted for w in notice_sequence(text)})
    frequency = word_frequency(docs, vocabulary, text_col)
    rarity = sorted(vocabulary, key=lambda w: (frequency[w], w))
    starts = sorted({w for _, text in wanted for w in first_words(sorted({*notice_sequence(text)}, key=rarity.index), threshold)})
    longest = max((len(notice_sequence(text)) for _, text in wanted), default=1)

    texts = docs.select(F.col(id_col).alias("doc_id"), words(lower_ascii(F.col(text_col)), PLAIN_WORD).alias("words"))
    joined = texts.select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"), F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("line")
    )
    cut = F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.size("words") - 1, F.lit(0)) / longest).cast("int")),
        lambda i: F.array_intersect(F.array(*[F.lit(w) for w in rarity]), F.slice("words", i * longest + 1, 2 * longest)),
    )
    none = F.array().cast("array<array<string>>")
    has_start = F.arrays_overlap("words", F.array(*[F.lit(w) for w in starts]))
    places = sum(
        (F.when(F.col("line").contains(f" {p} "), F.regexp_count("line", F.lit(f" (?={p} )"))).otherwise(0) for p in phrases), F.lit(0)
    )
    any_phrase = " (?=(?:" + "|".join(phrases) + ") )"
    blocks = joined.select(
        "doc_id", "n_words", "words", F.when(has_start, cut).otherwise(none).alias("blocks"), places.cast("long").alias("n_phrases"),
        F.when(places > 0, F.split("line", any_phrase)).alias("parts"),
        F.array_compact(F.array(*[F.when(F.col("line").contains(f" {p} "), F.lit(label)) for p, label in phrases.items()])).alias("phrase_labels"),
    )

    def count_words(part: Column) -> Column:  # each word of a part has one blank
        return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))

    found = blocks.select(
        "doc_id", "n_words", "n_phrases",
        count_words(F.element_at("parts", 1)).cast("long").alias("first_word"),
        (F.col("n_words") - count_words(F.element_at("parts", -1))).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct("phrase_labels")).alias("phrase_labels"),
        _held(F.col("blocks"), F.col("words"), _notice_table(wanted, rarity, threshold), longest).alias("held"),
    )
    return found.withColumn("notices", _most_specific(F.col("held"))).select(
        "doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels",
        F.array_sort(F.array_distinct(F.transform("notices", lambda x: x["label"]))).alias("notice_labels"),
        F.when(F.col("n_phrases") > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0))).alias("score"),
    )
