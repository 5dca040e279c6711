"""Token store, BPE and token counts against the tokenizer libraries and exact round trips."""

import os
import random
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulselake.llm import byte_bpe, token_store, wordpiece_counts
from pulselake.llm.id_blocks import pack, unpack
from pulselake.llm.text_chunks import ChunkEncoder

FOLDER = os.environ["TOKENIZER_DIR"]
ODD_TEXTS = [None, "", " ", "a\n  b", "\n \nb", "a ", "it's 's\t\tx 12 3", "x" * 5000, "日本語 テスト", "\xa0 b", "a.\x1c.b",
             "<|endoftext|> plain", "same text", "same text"]


def _random_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choice("  \n\tab1.'s\xa0\x1cé,") for _ in range(rng.randint(1, 40))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(ODD_TEXTS + _random_texts(300))]
    return spark.createDataFrame(rows + [(3, None, "repeated id")], "doc_id bigint, text string, ids string")


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    for count in (0, 1, 127, 128, 129, 1000):
        for high in (1, 2, 50_000, 2**32 - 1):
            ids = rng.integers(0, high, count, dtype=np.uint32)
            ids[rng.random(count) < 0.05] = 2**32 - 1  # outliers go to the exception lists
            assert (unpack(pack(ids)) == ids).all()
            assert (unpack(pack(ids), count // 3, count // 2) == ids[count // 3:count // 2]).all()


def test_token_store_returns_what_the_tokenizer_gives(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = f"{FOLDER}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    token_store.write_token_store(docs, f"{scratch}/token_store", path)
    got = {(r.start, r.doc_id, bytes(r.ids)) for r in token_store.read_token_store(spark, f"{scratch}/token_store").collect()}
    want, start = set(), 0
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id, r.text is not None, r.text or "")):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        want.add((start, row.doc_id, struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert {zlib.crc32(ids) for _, _, ids in got} == {zlib.crc32(ids) for _, _, ids in want}
    assert got == want


def test_empty_table_gives_an_empty_store(spark, docs, scratch):
    token_store.write_token_store(docs.limit(0), f"{scratch}/empty_store", f"{FOLDER}/byte_bpe_50k.json")
    assert token_store.read_token_store(spark, f"{scratch}/empty_store").count() == 0


def test_bpe_equals_the_library_and_decodes_to_the_text(docs):
    import tiktoken

    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(path),
                                special_tokens={})
    encoded = docs.withColumn("own_ids", byte_bpe.encode(F.col("text"), path))
    for row in encoded.withColumn("back", byte_bpe.decode(F.col("own_ids"), path)).collect():
        assert list(memoryview(bytes(row.own_ids)).cast("I")) == library.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_remembered_words_take_little_memory_and_forgetting_them_changes_nothing():
    def characters(texts):
        return [np.array(list(map(ord, text)), "<u4").tobytes() for text in texts]

    encoder, words = ChunkEncoder(characters), [f"word{i}" for i in range(400_000)]
    texts = [" ".join(words[i:i + 1000]) for i in range(0, len(words), 1000)]
    tracemalloc.start()
    try:
        before = pa.total_allocated_bytes()
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert ids == text.encode("utf-32-le")
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert held < 40_000_000
    forgetful = ChunkEncoder(characters, cache_bytes=1000)
    assert list(forgetful.encode(texts[:3])) == list(forgetful.encode(texts[:3])) == characters(texts[:3])


def test_pieces_merged_side_by_side_equal_single_merges():
    ranks, rng = byte_bpe.load_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken"), random.Random(3)
    pieces = [bytes(rng.choice(b" aeinrst\xc3\xa9") for _ in range(length)) for length in range(1, 33) for _ in range(40)]
    pieces = [piece for piece in pieces if piece not in ranks]
    merged = byte_bpe.merge_short_pieces(pieces, byte_bpe.PairRanks(ranks))
    assert [list(memoryview(ids).cast("I")) for ids in merged] == [byte_bpe.merge_piece(piece, ranks) for piece in pieces]


def test_longest_match_counts_equal_a_plain_search():
    rng = random.Random(0)
    for _ in range(100):
        pieces = {bytes([b]) for b in range(256)} | {
            bytes(rng.choice(b"abc") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(1, 30))}
        counter = wordpiece_counts.LongestMatchCounter(pieces)
        for _ in range(20):
            text, at, count = bytes(rng.choice(b"abcd") for _ in range(rng.randint(0, 25))), 0, 0
            while at < len(text):
                at = max(end for end in range(at + 1, len(text) + 1) if text[at:end] in pieces)
                count += 1
            assert counter.count(text) == count


def test_token_counts_of_null_and_blank_texts_are_zero(docs):
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    rows = docs.where("doc_id < 3").select("text", wordpiece_counts.token_count(F.col("text"), path).alias("n")).collect()
    assert all(row.n == 0 for row in rows)
    with pytest.raises(ValueError):
        wordpiece_counts.LongestMatchCounter({b"a"})
