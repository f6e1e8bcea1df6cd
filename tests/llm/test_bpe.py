"""Encoding against the tokenizers library, and decoding of its ids."""

import os
import random

import pytest
from tokenizers import Tokenizer

from vitalspark.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Invented odd texts: white space of every kind, marks, special tokens and long runs.
ODD = [
    "", " ", "a", "Hello, World's  best\tI'LL don't", "ΑΣ ΟΔΥΣΣΕΥΣ ς İstanbul ẞ ﬁ Ⅷ ²³ ½",
    "é ́ ñ ñ", "a\x1cb\x85c​d　e\x0bf\x00g", "日本語 한국어 𝔘𝔫𝔦 👩‍👩‍👧‍👦!!",
    "<|endoftext|>x <|startoftext|> <|endoftext|", "aaaaaaaaaaaaaaaaaaaaaaaaa", "1234 5.6e7", "a" * 5000,
    "'s''t're'VE", "\n\n", "Ａ ａ ſ K Å ǅ",
]


@pytest.fixture(scope="module")
def pair():
    with open(PATH, encoding="utf-8") as file:
        return bpe.WordBpe(file.read()), Tokenizer.from_file(PATH)


def ids_of(encoder, text):
    return list(memoryview(encoder.encode(text)).cast("i"))


def random_texts(count):
    rng = random.Random(5)
    letters = "abcdefghinorstu" * 3 + "AEIOUéèñßΣ'’,.!-0123 \t\n" + "".join(map(chr, range(0x250, 0x3FF, 7)))
    return ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(count)]


def test_same_ids(pair):
    encoder, library = pair
    for text in ODD + random_texts(4000):
        assert ids_of(encoder, text) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_are_encoded_once(monkeypatch):
    with open(PATH, encoding="utf-8") as file:
        encoder = bpe.WordBpe(file.read())
    encoded, word = [], encoder.word
    monkeypatch.setattr(encoder, "word", lambda text: encoded.append(text) or word(text))
    encoder.encode("Zorbel zorbel, (zorbel) ZORBEL! zorbel,")
    assert encoded.count("zorbel") == 1


def test_every_vocabulary_entry_as_a_word(pair):
    encoder, library = pair
    for token in list(library.get_vocab())[::3]:
        text = token.removesuffix("</w>")
        assert ids_of(encoder, text) == library.encode(text, add_special_tokens=False).ids, text


def test_frame(spark, pair):
    _, library = pair
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None, ODD[3]])]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in bpe.encode_texts(df, PATH).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert list(got[i].ids) == want
        assert got[i].decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode_texts(df.limit(0), PATH).collect() == []
