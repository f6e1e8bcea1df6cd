import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vitalspark.llm.token_alignment import align_tokenizers


def tokens(text, tokenizer, pieces):
    """Ids and bytes of both tokenizations, by the libraries and their own tables."""
    a = tokenizer.encode(" " + text, add_special_tokens=False)
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(spare)}
    yield a.ids, [bytes(byte[c] for c in tokenizer.id_to_token(i)) for i in a.ids]
    b = pieces.encode(text)
    named = [pieces.id_to_piece(i) for i in b]
    yield b, [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, named)]


def plain_groups(text, tokenizer, pieces):
    """Lists of ids of both sides between common ends."""
    if not text:
        return []
    (a, a_bytes), (b, b_bytes) = tokens(text, tokenizer, pieces)
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        group = [a[i]], [b[j]]
        left, right = len(a_bytes[i]), len(b_bytes[j])
        i, j = i + 1, j + 1
        while left != right:
            if left < right:
                group[0].append(a[i])
                left += len(a_bytes[i])
                i += 1
            else:
                group[1].append(b[j])
                right += len(b_bytes[j])
                j += 1
        groups.append(group)
    return groups


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    groups = [plain_groups(t, tokenizer, pieces) for t in texts]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    docs = Counter(pair for found in links for pair in found)
    most = Counter()
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    for g, found in zip(groups, links):
        named = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        yield (
            sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), found.total(),
            sum(n for pair, n in found.items() if docs[pair] == most[pair[0]]), sum(n * docs[pair] for pair, n in found.items()),
            hashlib.sha256(named.encode()).hexdigest() if g else "",
        )


#: Made up: special tokens as plain text, the mark that pieces use for spaces, long runs.
ODD = [
    None, "", " ", "\n\n  \t", "a", "a", "<|endoftext|> and </s>", "a ▁ b", "naïve 東京 🙂 ن", "\0", "!" * 20_000, "ab" * 3000,
    " " * 5000 + "x", "It's 12345 o'clock, they'll say.", "It's 12345 o'clock, they'll say.", " é﻿", "x" * 100_000,
]


def check(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as id", "'x' as same", "2 as copies")
    found = {r[0]: tuple(r)[1:] for r in align_tokenizers(df).collect()}
    assert len(found) == len(texts)
    for i, wanted in enumerate(plain_alignment(texts)):
        assert found[i] == wanted, (i, texts[i] and texts[i][:80])


def test_odd_texts(spark):
    check(spark, ODD)


def test_documents(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    check(spark, [r.text for r in documents.select("text").collect()])


def test_without_texts(spark):
    df = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert [tuple(r) for r in align_tokenizers(df).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2
    assert align_tokenizers(df.limit(0)).count() == 0
    assert align_tokenizers(spark.createDataFrame([(1, "▁")], "doc_id long, text string")).first().n_a == 0
