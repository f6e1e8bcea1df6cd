"""Licence notices against a plain comparison with every template."""

import re

from vitalspark.llm.licenses import TEMPLATES, scan_licenses


def pairs(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).strip().split(" ")
    return set(zip(words, words[1:], strict=False))


def brute(text):
    """Best template of every line and every paragraph of several lines."""
    lines = list(enumerate(re.split("\r?\n", text)))
    blocks = [(None, b) for b in re.split(r"\r?\n\s*\n", text) if "\n" in b]
    found = []
    for line, stretch in lines + blocks:
        own, best = pairs(stretch), []
        for name, template in TEMPLATES:
            other = pairs(template)
            dice = 2 * len(own & other) / (len(own) + len(other))
            if dice >= 0.8:
                best.append((-dice, name))
        if best:
            found.append((line, min(best)[1], round(-min(best)[0], 9)))
    return sorted(found, key=str)


def test_same_as_comparing_all(spark):
    mit = next(t for n, t in TEMPLATES if n == "MIT" and len(t) > 300)
    wrapped = re.sub(r"(.{60}\S*) ", r"\1\n", mit)
    texts = [
        "First words.\nAll rights reserved.\nlast", "RELEASED under the  MIT license!\r\nx", f"Intro\n\n{wrapped}\n\nend",
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC 3.0.", mit.replace("free of charge", "gratis"),
        "", " \n\n ", "word " * 30_000, "All rights reserved.\n" * 40, "one", *(t for _, t in TEMPLATES),
    ]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], None), (99, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = {}
    for r in scan_licenses(df).collect():
        got.setdefault(r.doc_id, []).append((r.line, r.license, round(r.dice, 9)))
    for i, text, _ in rows:
        assert sorted(got.get(i, []), key=str) == brute(text or ""), text
    assert scan_licenses(df.limit(0)).collect() == []


def test_notices_among_other_words(spark):
    mit = next(t for n, t in TEMPLATES if n == "MIT" and len(t) > 300)
    wrapped = re.sub(r"(.{60}\S*) ", r"\1\n", mit)
    cases = {
        "Copyright 2024 Example Inc. All rights reserved.": [(0, "all-rights-reserved", 1.0)],
        "Intro\nThe maps on this page were drawn by hand. Licensed under CC BY 4.0.": [(1, "CC-BY-4.0", 1.0)],
        "Our text. Licensed under CC BY-SA 4.0. Some more words here. All rights reserved. All rights reserved.":
            [(0, "CC-BY-SA-4.0", 1.0), (0, "all-rights-reserved", 1.0)],
        f"{mit} All rights reserved.": [(0, "MIT", None), (0, "all-rights-reserved", 1.0)],
        f"{' '.join(map(str, range(90)))}\n{wrapped}\n{' '.join(map(str, range(90, 180)))}": [(None, "MIT", 1.0)],
        "In this long line, this work is licensed under the GNU General Public License, version 3, as all of it is.": [(0, "GPL-3.0", 1.0)],
        "A text of ours. Licensed under CC BY-NC 3.0. Some more words.": [],
        "All the rights were reserved, and licensed work is under review by the public.": [],
    }
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {}
    for r in scan_licenses(df).collect():
        got.setdefault(r.doc_id, []).append((r.line, r.license, r.dice))
    for i, (text, want) in enumerate(cases.items()):
        found = sorted(got.get(i, []), key=str)
        assert [f[:2] for f in found] == [w[:2] for w in want], text
        assert all(w[2] in (None, f[2]) for f, w in zip(found, want, strict=True)), text


def test_no_python_in_the_plan(spark):
    df = spark.createDataFrame([(1, "All rights reserved.")], "doc_id long, text string")
    plan = scan_licenses(df)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
