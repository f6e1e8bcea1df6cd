"""Which tokens of two tokenizers cover the same bytes, over a whole corpus.

Two tokenizations of a text are cut at each byte where tokens of both end. The tokens between two
cuts are linked with each other. Equal texts are aligned once and counted as often as they occur.
How many documents hold a pair of linked ids is counted over the corpus, and each block of texts
gets the counts of its own pairs only, so nothing has to fit one machine but a block.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitalspark.llm.batches import slices, text_bytes
from vitalspark.llm.bpe import byte_letters
from vitalspark.llm.steps import written
from vitalspark.session import job_folder

#: How byte-level vocabularies split a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Links of one group of tokens from which equal ids in it are counted before they are paired.
LARGE = 1 << 12
NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = "same string, block string, " + "".join(f"{n} bigint, " for n in NUMBERS) + (
    "groups_sha256 string, pairs array<int>, links array<bigint>, held array<struct<a: bigint, b: bigint, docs: bigint>>"
)
MEASURED = "same string, " + "".join(f"{n} bigint, " for n in (*NUMBERS, "n_best", "count_sum")) + "groups_sha256 string"


class Side:
    """One tokenizer: ids of a text, and the bytes and names of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces: list[bytes], marks: tuple[bytes, ...]):
        self.encode, self.pieces, self.count = encode, pieces, len(pieces)
        self.sizes = np.array([len(p) for p in pieces], np.int64)
        #: the decimal id with each mark that may follow it, mark after mark
        self.names = pa.array([b"%d%s" % (i, mark) for mark in marks for i in range(len(pieces))], pa.large_binary())


def byte_side(spec: str) -> Side:
    """Byte-level vocabulary; its special tokens are plain text, and a space is put first."""
    spec = json.loads(spec)
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    special = {t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if i not in special}
    pieces = [b""] * (1 + max(*special, *ranks.values()))
    for piece, i in ranks.items():
        pieces[i] = piece
    encoding = tiktoken.Encoding("byte_side", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], pieces, (b",", b"|"))


def piece_side(model: bytes) -> Side:
    """Vocabulary of pieces, which puts a space first by itself."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [
        bytes([int(piece[1:-1], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(processor.id_to_piece(list(range(processor.get_piece_size()))))
    ]
    return Side(lambda texts: processor.encode(texts, num_threads=1), pieces, (b",", b";"))


@lru_cache(1)
def load(files: tuple[str, bytes]) -> tuple[Side, Side]:
    """Both tokenizers, built once in each worker process."""
    return byte_side(files[0]), piece_side(files[1])


def starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


class Tokens:
    """Ids of several texts, joined, with the byte at which each token ends."""

    def __init__(self, side: Side, rows: list[list[int]]):
        self.side, self.first = side, starts([len(r) for r in rows])
        self.ids = np.fromiter(chain.from_iterable(rows), np.int64, self.first[-1])
        self.ends = np.cumsum(side.sizes[self.ids])


def linked_pairs(a: np.ndarray, b: np.ndarray, counts: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of ids within each group, as one number, with their group and their links.

    ``counts`` holds how many tokens of ``a`` and of ``b`` each group has, in order.
    """
    links = counts[:, 0] * counts[:, 1]
    first = np.stack([starts(counts[:, 0]), starts(counts[:, 1])], 1)
    small = np.where(links < LARGE, links, 0)
    group = np.repeat(np.arange(len(links)), small)
    step = np.arange(len(group)) - np.repeat(starts(small)[:-1], small)
    left, right = np.divmod(step, counts[group, 1])
    pairs = [a[first[group, 0] + left] * kinds + b[first[group, 1] + right]]
    groups, times = [group], [np.ones(len(group), np.int64)]
    for i in np.flatnonzero(links >= LARGE):
        x, n = np.unique(a[first[i, 0] : first[i + 1, 0]], return_counts=True)
        y, m = np.unique(b[first[i, 1] : first[i + 1, 1]], return_counts=True)
        pairs.append(np.add.outer(x * kinds, y).ravel())
        times.append(np.multiply.outer(n, m).ravel())
        groups.append(np.full(len(pairs[-1]), i))
    return np.concatenate(pairs), np.concatenate(groups), np.concatenate(times)


def group_digests(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
    """Digest of each text's groups, written as ids of ``a``, a bar, ids of ``b``, and a semicolon between groups."""
    last = lambda group: np.diff(group, append=-1) != 0
    place_a = np.arange(len(group_a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(group_b)) + np.searchsorted(group_a, group_b, "right")
    names = np.empty(len(group_a) + len(group_b), np.int64)
    names[place_a] = a.ids + a.side.count * last(group_a)
    names[place_b] = b.ids + b.side.count * last(group_b) + len(a.side.names)
    data, offsets = text_bytes(pa.concat_arrays([a.side.names, b.side.names]).take(pa.array(names)))
    edges = offsets[a.first + b.first].tolist()
    return [hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(edges, edges[1:])]


def align_block(sides: tuple[Side, Side], texts: list[str], copies: np.ndarray) -> dict[str, pa.Array]:
    """Measures of each text, its distinct pairs, and how many documents of the block hold each pair.

    ``pairs`` are places in ``held``, which stands on the first text only.
    """
    rows = [side.encode(texts) for side in sides]
    for i, text in enumerate(texts):
        whole = b" " + text.encode()
        if any(b"".join(map(side.pieces.__getitem__, r[i])) != whole for side, r in zip(sides, rows)):
            rows[0][i] = rows[1][i] = []
    a, b = map(Tokens, sides, rows)
    cut = np.zeros(1 + (a.ends[-1] if len(a.ends) else 0), bool)
    cut[a.ends] = True
    both = np.zeros(len(cut), bool)
    both[b.ends[cut[b.ends]]] = True
    group = np.cumsum(both)
    group_a, group_b = group[a.ends - 1], group[b.ends - 1]
    count = int(group[-1])
    counts = np.stack([np.bincount(group_a, minlength=count), np.bincount(group_b, minlength=count)], 1)
    text_of_a = np.repeat(np.arange(len(texts)), np.diff(a.first))
    text = text_of_a[np.searchsorted(group_a, np.arange(count))]
    kinds = sides[1].count
    pair, of, times = linked_pairs(a.ids, b.ids, counts, kinds)
    span = sides[0].count * kinds
    # one number for text and pair; sorted, as all later steps rely on
    key = text[of] * span + pair
    distinct, where = np.unique(key, return_inverse=True)
    links = np.bincount(where, times, len(distinct)).astype(np.int64)
    text_of_pair = distinct // span
    pairs, place = np.unique(distinct % span, return_inverse=True)
    held = np.bincount(place, copies[text_of_pair], len(pairs)).astype(np.int64)
    per_text = starts(np.bincount(text_of_pair, minlength=len(texts))).astype(np.int32)
    lists = lambda values, kind: pa.ListArray.from_arrays(per_text, pa.array(values, kind))
    shared = pa.StructArray.from_arrays([pa.array(pairs // kinds), pa.array(pairs % kinds), pa.array(held)], ["a", "b", "docs"])
    return {
        "n_a": pa.array(np.diff(a.first)),
        "n_b": pa.array(np.diff(b.first)),
        "n_groups": pa.array(np.bincount(text, minlength=len(texts))),
        "n_links": pa.array(np.bincount(text, counts[:, 0] * counts[:, 1], len(texts)).astype(np.int64)),
        "groups_sha256": pa.array(group_digests(a, b, group_a, group_b)),
        "pairs": lists(place, pa.int32()),
        "links": lists(links, pa.int64()),
        "held": pa.ListArray.from_arrays(pa.array([0] + [len(pairs)] * len(texts), pa.int32()), shared),
    }


def measure_block(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Add to each text of a block what the corpus-wide counts of its pairs say."""
    known = known.sort_by([("a", "ascending"), ("b", "ascending")])
    docs, most = (known[c].to_numpy() for c in ("docs", "most"))
    pairs, links = (texts[c].combine_chunks() for c in ("pairs", "links"))
    place, times = pairs.flatten().to_numpy(), links.flatten().to_numpy()
    edges = starts(np.diff(pairs.offsets.to_numpy()))
    total = lambda values: pa.array(np.diff(starts(values)[edges]))
    best = total(times * (docs == most)[place])
    return texts.select(["same", *NUMBERS]).append_column("n_best", best).append_column("count_sum", total(times * docs[place])).append_column(
        "groups_sha256", texts["groups_sha256"]
    )


def align_tokenizers(
    df: DataFrame, byte_vocabulary: str | None = None, piece_model: str | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers match in every whole text.

    Returns ``key`` and, for each row: tokens of either (``n_a``, ``n_b``), groups between common
    ends (``n_groups``), links of tokens that share a group (``n_links``), links to the id of the
    second tokenizer that most documents link with the id of the first (``n_best``, ties
    included), the sum over links of the documents that hold the same pair (``count_sum``), and
    a digest of the groups (``groups_sha256``). Null and empty texts, and texts that either tokenizer
    does not give back byte for byte, have no tokens: zeros and an empty string.

    The files are a byte-level vocabulary of the tokenizers library and a sentencepiece model on
    the driver, by default those in the folder that TOKENIZER_DIR names; tasks get their content.
    """
    spark = df.sparkSession
    folder = os.environ["TOKENIZER_DIR"] if None in (byte_vocabulary, piece_model) else ""
    with open(byte_vocabulary or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(piece_model or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = load(files.value)
        for batch in slices(batches, "text"):
            same = batch.column("same")
            found = align_block(sides, batch.column("text").to_pylist(), batch.column("copies").to_numpy())
            found = {"same": same, "block": pa.array([same[0].as_py()] * len(same))} | found
            yield pa.RecordBatch.from_arrays(list(found.values()), list(found))

    rows = df.select(F.col(key).alias("id"), F.col(text).alias("text"))
    same = F.sha2("text", 256).alias("same")
    distinct = rows.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).select("text", "copies", same)
    aligned = written(distinct.mapInArrow(run, ALIGNED), path := job_folder(spark, "alignment"))
    pairs = spark.read.parquet(path).select("block", F.inline("held"))
    counts = pairs.groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    # at most as many rows for each id as the second vocabulary has entries
    counts = counts.withColumn("most", F.max("docs").over(Window.partitionBy("a")))
    known = pairs.drop("docs").join(counts, ["a", "b"])
    measured = aligned.drop("held").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(measure_block, MEASURED)
    # a text with very many copies is one key here; adaptive execution splits its rows, which are small
    joined = rows.select("id", same).join(measured, "same", "left")
    numbers = (F.coalesce(n, F.lit(0)).alias(n) for n in (*NUMBERS, "n_best", "count_sum"))
    return joined.select(F.col("id").alias(key), *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
