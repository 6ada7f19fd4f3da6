import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken

from churnlens.llm.byte_pairs import SPLIT, decode_documents, encode_documents, pack_numbers, read_ranks, unpack_numbers


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


# Made up to hold every kind of white space run, contraction and number.
EDGES = ["it's  they'll\t\tgo", " \n\n x", "a   b　", "12 345,6 !?", "x" * 5000, "\r\n", "'S 's", "é \U0001f642‍"]


def test_tokens_equal_the_library_and_decode_to_the_text(spark, odd, ranks):
    extra = spark.createDataFrame([(100 + k, text) for k, text in enumerate(EDGES)], "doc_id long, text string")
    docs = odd.select("doc_id", "text").union(extra)
    library = tiktoken.Encoding("whole", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks), special_tokens={})
    want = Counter((r.doc_id, np.array(library.encode_ordinary(r.text or ""), "<u4").tobytes(), (r.text or "").encode())
                   for r in docs.collect())
    encoded = encode_documents(docs.withColumnRenamed("doc_id", "number"), ranks, "number")
    assert Counter((r.id, bytes(r.tokens), bytes(r.text)) for r in decode_documents(encoded, ranks).collect()) == want


def test_other_columns_and_empty_tables(odd, nothing, ranks):
    assert encode_documents(odd, ranks).count() == odd.count()
    assert decode_documents(encode_documents(nothing, ranks), ranks).collect() == []


def test_unknown_tokens_fail(spark, ranks):
    broken = spark.createDataFrame([(1, bytearray(b"\xff\xff\xff\x00"))], "id long, tokens binary")
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_documents(broken, ranks).collect()


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 1 << 21, 1 << 28, 5])
    assert unpack_numbers(pack_numbers(numbers)).tolist() == numbers.tolist()
    assert len(unpack_numbers(b"")) == 0


def test_packing_many_numbers_needs_little_memory():
    numbers = np.random.default_rng(1).integers(0, 1 << np.arange(3_000_000) % 31, dtype=np.int32)
    tracemalloc.start()
    packed = pack_numbers(numbers)
    found = unpack_numbers(packed)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == numbers).all() and peak < 60 << 20
