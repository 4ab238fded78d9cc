import random
import struct
from base64 import b64encode
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from logpulse.llm.byte_bpe import PATTERN, decode_texts, encode_texts, folded_words, load_ranks
from logpulse.llm.common import tokenizer_file
from logpulse.llm.packing import OpenBins, pack_documents
from logpulse.llm.piece_counts import WORD_START, PieceCounter, count_tokens
from logpulse.llm.token_files import KeyIndex, describe_documents, find_ids, write_token_files
from logpulse.llm.tokens import TextEncoder
from tests.llm.helpers import documents, odd_texts


def tokenizer(name):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(tokenizer_file(name))
    found.encode_special_tokens = True
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packing_places_every_piece_once(spark, capacity):
    texts = odd_texts()
    rows = pack_documents(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), capacity=capacity, open_bins=50).collect()
    encode, expected = tokenizer("word_bpe_49k.json"), {}
    for i, text in enumerate(texts):
        ids = [*encode(text), 0]
        for k in range(0, len(ids), capacity):
            expected[i, k // capacity] = k, len(ids[k : k + capacity]), crc32(packed(ids[k : k + capacity]))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= capacity
    least = -(-sum(r.length for r in rows) // capacity)
    assert len(sequences) <= 1.1 * least + 1


def test_fullest_bin_closes_first():
    bins = OpenBins(10, 2)
    assert [bins.put(n) for n in (6, 7, 9, 1, 3, 4)] == [(0, 0), (1, 0), (2, 0), (2, 9), (0, 6), (3, 0)]


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark):
    import tiktoken

    texts, path = odd_texts(), tokenizer_file("byte_bpe_50k.tiktoken")
    encode = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=load_ranks(path), special_tokens={}).encode_ordinary
    for folded in (0, 10, 20_000):
        encoded = encode_texts(documents(spark, texts), path, folded=folded, decoded=folded > 10)
        coded = (encoded if folded > 10 else decode_texts(encoded, path)).collect()
        assert {r.doc_id: (bytes(r.ids), bytes(r.bytes)) for r in coded} == {i: (packed(encode(t or "")), (t or "").encode()) for i, t in enumerate(texts)}


def test_parts_join_to_the_ids_of_whole_texts():
    pieces = ["a", "B", "'s", "'", "re", " ", "  ", "\n", "\t", "\r\n", "1", "23", ".", ",", "—", "é", "ß", "×", "÷", "日本", "\u0301", "\u00a0", "\u3000", "\x1c",
              "\x85", "İ", "ﬁ", "😀", "<|endoftext|>", "I'll", "|"]
    rng = random.Random(1)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))) for _ in range(5000)] + [None]
    for name, byte_level in (("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)):
        ids, offsets = TextEncoder(tokenizer_file(name), byte_level).encode(pa.array(texts, pa.string()))
        encode = tokenizer(name)
        for text, a, b in zip(texts, offsets, offsets[1:]):
            assert ids[a:b].tolist() == encode(text), text


def test_the_fold_encodes_the_frequent_words(spark):
    import tiktoken

    path, texts = tokenizer_file("byte_bpe_50k.tiktoken"), ["often often seldom, Über often"] * 3
    encode = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=load_ranks(path), special_tokens={}).encode_ordinary
    assert folded_words(documents(spark, texts), path, 1) == {" often": packed(encode(" often"))}
    assert folded_words(documents(spark, texts), path) == {word: packed(encode(word)) for word in ("often", " often", " seldom", " Über")}


def test_token_files_round_trip(spark, tmp_path):
    texts, folder = odd_texts(), str(tmp_path / "files")
    docs = documents(spark, texts).selectExpr("cast(if(doc_id = 3, null, 2 * doc_id) as long) doc_id", "text", "id")
    docs = docs.unionAll(docs.filter("doc_id = 20"))
    write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), folder, end_id=2)
    encode, expected, start = tokenizer("byte_bpe_50k.json"), [], 0
    for key, text in [(None, texts[3]), *((2 * i, t) for i, t in enumerate(texts) for _ in range(1 + (i == 10)) if i != 3)]:
        ids = [*encode(text), 2]
        expected.append((key, start, len(ids), crc32(packed(ids))))
        start += len(ids)
    assert sorted(map(tuple, describe_documents(spark, folder).collect()), key=lambda r: r[1]) == expected
    assert [x.tolist() for x in find_ids(folder, 20)] == [[*encode(texts[10]), 2]] * 2
    assert find_ids(folder, 21) == []


def test_key_index_is_minimal_and_knows_absent_keys():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 20_000))
    index = KeyIndex.build(keys, np.column_stack([keys, keys]))
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    values, found = index.find(keys)
    assert found.all() and (values[:, 0] == keys).all() and not index.find(keys + 1)[1][~np.isin(keys + 1, keys)].any()


def test_piece_counts_equal_greedy_longest_match(spark):
    vocabulary = [WORD_START, "a", "b", "ab", "abc", "bcd", "cab", WORD_START + "ab", WORD_START + "abcx"]

    def greedy(word):
        word, tokens = WORD_START + word, 0
        while word:
            longest = next((k for k in range(len(word), 0, -1) if word[:k] in vocabulary), 0)
            if not longest:
                return 0
            word, tokens = word[longest:], tokens + 1
        return tokens

    rng, counter = random.Random(3), PieceCounter(vocabulary)
    words = ["".join(rng.choice("abcdx") for _ in range(rng.randint(1, 9))) for _ in range(3000)]
    assert [counter.count(w) for w in words] == [greedy(w) for w in words]
    texts = [None, "", "  ", " ".join(words), "ab\nab x"]
    expected = [(i, len(ws := (t or "").split()), sum(greedy(w) or 1 for w in ws), sum(not greedy(w) for w in ws)) for i, t in enumerate(texts)]
    assert sorted(map(tuple, count_tokens(documents(spark, texts), vocabulary).collect())) == expected


def test_empty_tables(spark, tmp_path):
    none = documents(spark, ["a"]).filter("false")
    assert pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert encode_texts(none, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
    write_token_files(none, tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "none"), end_id=2)
    assert describe_documents(spark, str(tmp_path / "none")).count() == 0
    assert count_tokens(none, ["a"]).count() == 0


def test_byte_bpe_joins_white_space_that_ends_a_text(spark, tmp_path):
    import tiktoken

    ranks = {bytes([i]): i for i in range(256)} | {b"  ": 256, b"\n ": 257, b" a": 258}
    path = tmp_path / "runs.tiktoken"
    path.write_text("".join(f"{b64encode(piece).decode()} {rank}\n" for piece, rank in ranks.items()))
    encode = tiktoken.Encoding("runs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    texts = ["".join(text) for n in range(5) for text in product("a \n", repeat=n)]
    assert {r.doc_id: bytes(r.ids) for r in encode_texts(documents(spark, texts), str(path)).collect()} == {i: packed(encode(t)) for i, t in enumerate(texts)}
