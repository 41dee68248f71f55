"""Token automaton: same ids and text as the tokenizer library, odd texts included."""

import hashlib
import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from marea.llm.wordpieces import SETTLED, TokenAutomaton, WordVocabulary, decode_ids, document_tokens, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return WordVocabulary(PATH)


def merged(word, merges):
    """Applies every merge in turn, from left to right."""
    parts = list(word)
    for pair in merges:
        i = 0
        while i < len(parts) - 1:
            if (parts[i], parts[i + 1]) == pair:
                parts[i:i + 2] = ["".join(pair)]
            i += 1
    return parts


def test_random_merges():
    rng = random.Random(4)
    for _ in range(150):
        tokens, merges = ["a", "b", "c"], []
        while len(merges) < 12:
            pair = rng.choice(tokens), rng.choice(tokens)
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        automaton = TokenAutomaton(["a", "b", "c"], merges)
        for _ in range(60):
            word = "".join(rng.choice("aabc") for _ in range(rng.randint(1, 14)))
            assert [automaton.labels[arc] for arc in automaton.path(word)] == merged(word, merges)
    assert automaton.path("") == []
    with pytest.raises(ValueError):
        automaton.path("ax")
    with pytest.raises(ValueError):
        TokenAutomaton(["a", "aa"], [("a", "a")])


def odd_texts():
    # Made up for the test: control strings, marks, letters of many scripts, long runs.
    return [
        None, "", "   \n\t", "Hello, WORLD! it's I'LL 1234", "<|endoftext|> a<|startoftext|><|endoftext|>b <|ENDOFTEXT|> <|end",
        "ΟΔΟΣ Σ σς", "café ȩ́ Å İstanbul", "漢字とかな 한국어 ①②", "😀👍🏽 a​b c　d", "꟎X ꟏ \U00011db0a",
        "a" * 30_000, "ha" * 9_000 + "!" * 5_000, "\x00\x01 \x85", "x'S 'tis ''''s",
    ]


def test_same_as_the_library(spark, vocabulary):
    library = Tokenizer.from_file(PATH)
    rng = random.Random(8)
    texts = odd_texts() + ["".join(rng.choice("aeinrst'é 1!A") for _ in range(300)) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(out) == len(rows)
    for row in out:
        if texts[row.doc_id] is None:
            assert row.ids is None and row.decoded is None
            continue
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert list(array("I", row.ids)) == ids, texts[row.doc_id][:50]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_settled_characters_split_alike(vocabulary):
    library = vocabulary.library
    for c in map(chr, range(1, 0xD7A4)):
        text = f"a{c}!{c}1"
        if SETTLED.fullmatch(c):
            split = [word for word, _ in vocabulary._split.pre_tokenize_str(library.normalizer.normalize_str(text))]
            assert vocabulary.words(text) == split, hex(ord(c))


def test_document_digests(spark, scratch):
    texts = odd_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(PATH)
    found = {r.doc_id: r for r in document_tokens(spark, scratch).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
