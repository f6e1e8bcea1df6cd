"""Licence notices in texts, found by comparing word pairs with known wordings.

Everything runs as built-in column functions. A stretch that is similar enough to a template holds
a certain number of its word pairs, and so at least one of its first few. Lines and paragraphs with
none of these are ruled out early.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Public wordings of licence notices: name, text.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
]


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_pairs(text: Column) -> Column:
    """Hashes of the distinct pairs of adjacent words, after folding case and punctuation."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    pairs = lambda w: F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)
    )
    return F.array_distinct(bind(words, pairs))


def placed_pairs(text: Column) -> Column:
    """All pairs of adjacent words in order: hash, place, and whether a line ends between the words."""
    folded = lambda t: F.split(F.regexp_replace(F.lower(t), r"[^\p{L}\p{N}]+", " "), " ")
    words = F.flatten(
        F.transform(
            F.split(text, "\r?\n"),
            lambda t, i: F.transform(F.filter(folded(t), lambda w: w != ""), lambda w: F.struct(w.alias("word"), i.alias("row"))),
        )
    )
    pair = lambda a, b: F.struct(F.xxhash64(a.word, b.word).alias("pair"), a.row.alias("row"), b.row.alias("next"))
    pairs = bind(words, lambda w: F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), pair))
    return F.transform(pairs, lambda p, i: F.struct(p.pair.alias("pair"), i.alias("at"), p.row.alias("row"), p.next.alias("next")))


def best_stretches(placed: Column, template: Column) -> Column:
    """The stretch most similar to ``template`` from each place where one of its pairs occurs.

    The most similar stretches begin and end with a pair of the template, so only those are compared.
    Each counts as at least as long as the template: the name of a licence without its version, or
    before another version, is not the whole notice.
    """

    def ending(start: Column, ends: Column) -> Column:
        def scored(end: Column, i: Column) -> Column:
            shared = F.size(F.array_distinct(F.slice(ends.pair, F.lit(1), i + 1)))
            other = end.at - start.at - i
            dice = lambda n: 2 * n / (F.size(template.pairs) + F.greatest(n + other, F.size(template.pairs)))
            return F.struct(
                (-bind(shared, dice)).alias("far"), template.license.alias("license"), start.at.alias("start"),
                end.at.alias("end"), (start.row != end.next).alias("wrapped"),
            )

        return F.array_min(F.transform(ends, scored))

    from_each = lambda hits: F.transform(
        hits, lambda start, i: bind(F.slice(hits, i + 1, template.most), lambda ends: ending(start, ends))
    )
    return bind(F.filter(placed, lambda p: F.array_contains(template.pairs, p.pair)), from_each)


def apart(found: Column) -> Column:
    """Of stretches that overlap, the most similar one; of equal ones the first by name."""
    overlaps = lambda a, b: (a.start <= b.end) & (b.start <= a.end)
    add = lambda kept, s: F.when(F.exists(kept, lambda k: overlaps(k, s)), kept).otherwise(F.concat(kept, F.array(s)))
    return bind(F.array_sort(found), lambda f: F.aggregate(f, F.slice(f, 1, 0), add))


def scan_licenses(
    df: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8,
    templates: list[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """Licence notices of every whole text: ``key``, ``line``, ``license``, ``dice``.

    Notices are searched in the lines (``line`` counts from 0) and in the paragraphs of several
    lines (``line`` is null), separated by blank lines. A line or paragraph that as a whole has a
    similarity of at least ``least`` to a template gives a row with its most similar one; of equal
    ones the first by name. So does each stretch of words inside it, as long as other words stand
    around it; of overlapping stretches the most similar counts, and in paragraphs only those that
    run over a line's end. A licence gives one row in each line or paragraph. Texts without a
    notice, or null or empty, give no row.
    """
    bound = least / (2 - least)
    wordings = df.sparkSession.range(1).select(F.array(*(word_pairs(F.lit(t)) for _, t in templates))).first()[0]
    longs = lambda values: F.array(*map(F.lit, values)).cast("array<bigint>")
    needed = [math.ceil(len(w) * bound - 1e-9) for w in wordings]
    known = F.array(
        *(
            F.struct(
                F.lit(name).alias("license"), longs(w).alias("pairs"), F.lit(n).alias("needed"),
                F.lit(math.ceil(2 * len(w) / bound)).alias("most"),
            )
            for (name, _), w, n in zip(templates, wordings, needed, strict=True)
        )
    )
    first = longs(sorted({p for w, n in zip(wordings, needed, strict=True) for p in w[: len(w) - n + 1]}))

    unit = lambda line, t: F.struct(line.alias("line"), t.alias("stretch"), word_pairs(t).alias("pairs"))
    lines = F.transform(F.split(text, "\r?\n"), lambda t, i: unit(i, t))
    blocks = F.filter(F.split(text, r"\r?\n\s*\n"), lambda t: t.contains("\n"))
    blocks = F.transform(blocks, lambda t: unit(F.lit(None).cast("int"), t))
    paired = df.select(key, F.inline(F.concat(lines, blocks))).filter(F.arrays_overlap("pairs", first))

    shared = lambda t: F.size(F.array_intersect("pairs", t.pairs))
    near = F.filter(known, lambda t: shared(t) >= t.needed)
    dice = lambda t: 2 * shared(t) / (F.size("pairs") + F.size(t.pairs))

    def notices(near: Column) -> Column:
        whole = F.array_min(F.transform(near, lambda t: F.struct((-dice(t)).alias("far"), t.license.alias("license"))))
        inside = bind(placed_pairs(F.col("stretch")), lambda p: F.flatten(F.transform(near, lambda t: best_stretches(p, t))))
        inside = F.filter(apart(F.filter(inside, lambda s: s.far <= -least)), lambda s: F.col("line").isNotNull() | s.wrapped)
        inside = F.transform(inside, lambda s: F.struct(s.far.alias("far"), s.license.alias("license")))
        found = F.concat(F.filter(F.array(whole), lambda s: s.far <= -least), inside)
        return bind(found, lambda f: F.filter(f, lambda s, i: ~F.array_contains(F.slice(f.license, F.lit(1), i), s.license)))

    found = paired.select(key, "line", near.alias("near"), "stretch", "pairs").filter(F.size("near") > 0)
    return found.select(key, "line", F.explode(notices(F.col("near"))).alias("best")).select(
        key, "line", "best.license", (-F.col("best.far")).alias("dice")
    )
