import base64
import hashlib
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from kassaflow.llm.byte_bpe import PATTERN, ByteBPE, decode_documents, encode_documents
from kassaflow.llm.token_counts import count_tokens, read_cache
from tests.llm.corpora import ODD_TEXTS, documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")


def real_texts(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    return [r.text for r in table.select("text").collect()]


def test_codes_equal_the_tiktoken_library(spark):
    with open(RANKS, "rb") as file:
        data = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = ByteBPE(data)
    for text in ODD_TEXTS + real_texts(spark):
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert coder.decode(ids) == (text or "").encode()


def test_encoded_documents_decode_to_their_texts(spark):
    rows = documents(spark, ODD_TEXTS)
    coded = encode_documents(rows, RANKS)
    assert {r.doc_id: r.text for r in decode_documents(coded, RANKS).collect()} == {
        i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert all(r.decoded_sha256 == hashlib.sha256((ODD_TEXTS[r.doc_id] or "").encode()).hexdigest()
               for r in coded.collect())


def test_counts_equal_the_library_and_are_encoded_once(spark, scratch):
    texts = ODD_TEXTS + real_texts(spark) + ["A  b\nc", "A b c", " A b c "]
    library = Tokenizer.from_file(WORDS)
    cache = scratch + "/cache"
    for _ in range(2):  # the second run finds every count in the cache
        got = {r.doc_id: r for r in count_tokens(documents(spark, texts), WORDS, cache).collect()}
        assert [got[i].n_tokens for i in range(len(texts))] == [
            len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
        assert got[5].n_bytes == len(ODD_TEXTS[5].encode())
        stored = read_cache(spark, cache)
        assert stored.count() == stored.select("content_key").distinct().count()
    assert count_tokens(documents(spark, texts).limit(0), WORDS).count() == 0
