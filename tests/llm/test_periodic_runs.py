import random

from vitalspark.llm.periodic_runs import collapse_runs, collapse_texts


def plain_runs(words):
    """Every run by trying each start and period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period) and not any(s <= start and start + length <= s + n for s, n, _ in found):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def plain_collapse(text):
    words = text.split()
    runs = plain_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(seed):
    """Texts over few words, with periodic parts of all sizes joined at random."""
    pick = random.Random(seed)
    for _ in range(150):
        words = []
        for _ in range(pick.randint(0, 5)):
            unit = [pick.choice("abcd"[: pick.randint(1, 4)]) for _ in range(pick.randint(1, 12))]
            words += (unit * 9)[: pick.randint(1, 9 * len(unit))]
        yield pick.choice([" ", "\n", "\t ", "\x0b"]).join(words).encode()


def test_equal_to_plain_search():
    for seed in range(6):
        texts = list(made_up_texts(seed))
        runs, collapsed = collapse_texts(texts)
        for text, *found in zip(texts, runs, collapsed):
            assert tuple(found) == plain_collapse(text), text


def test_very_long_texts():
    size = 300_000
    other = [b"%d" % i for i in range(size // 5)]
    texts = [b"a " * size, b" ".join(other * 5), b" ".join([b"x", b"y"] * 100 + other)]
    runs, collapsed = collapse_texts(texts)
    assert runs == [[(0, size, 1)], [(0, size, size // 5)], [(0, 200, 2)]]
    assert collapsed == [b"a", b" ".join(other), b" ".join([b"x", b"y"] + other)]


def test_table_with_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "né né né né né né"), (4, "a b a b a b a b"), (None, "no break no break")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as start")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(df).collect()]
    assert found == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 6, 1)], "né"), (4, [(0, 8, 2)], "a b"), (None, [], "no break no break"),
    ]
    assert collapse_runs(df.limit(0)).count() == 0
