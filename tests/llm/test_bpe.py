import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lobbycard.llm.bpe import BytePairCodec
from lobbycard.llm.queries import MULTILINGUAL_VOCABULARY
from lobbycard.llm.rank_queue import NO_RANK, RankQueue
from lobbycard.llm.tables import vocabulary_path
from lobbycard.llm.vocabularies import SPLIT_PATTERN, read_rank_file
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import frame


def build_encoders(ranks):
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec(ranks), reference.encode_ordinary


@pytest.fixture(scope="module")
def encoders():
    return build_encoders(read_rank_file(vocabulary_path(MULTILINGUAL_VOCABULARY)))


def test_rank_queue_pops_lowest_rank_first():
    queue, popped = RankQueue(300_000), []
    queue.push(np.array([299_999, 64, NO_RANK, 4096, 64]), np.arange(5))
    for rank, positions in queue.drain():
        popped.append((rank, sorted(positions)))
        if rank == 4096:
            queue.push(np.array([0, 299_999]), np.array([7, 8]))
    assert popped == [(64, [1, 4]), (4096, [3]), (0, [7]), (299_999, [0, 8])]


EDGE_CASE_TEXT_STRATEGY = st.text(" \t\n\x0b\x1c\x85\xa0 　aes't1٣é日🚀.")


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=8))
def test_token_ids_match_tiktoken(encoders, texts):
    codec, reference_encode = encoders
    assert codec.encode_texts(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize("seed", range(25))
def test_merges_match_tiktoken_for_arbitrary_rank_order(seed):
    rng = random.Random(seed)

    def make_text(max_length):
        return "".join(rng.choices("aab", k=rng.randint(2, max_length)))

    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = dict.fromkeys([*byte_tokens, *(make_text(5).encode() for _ in range(25))])
    codec, reference_encode = build_encoders(
        {token: rank for rank, token in enumerate(tokens)}
    )
    texts = [make_text(40) for _ in range(100)]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_edge_case_rows_and_long_pre_tokens_round_trip(spark, encoders):
    codec, reference_encode = encoders
    long_words = [
        "a" * 300_001,
        "".join(random.Random(1).choices("etaoinshr", k=100_000)),
    ]
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *enumerate([LONG_TEXT, "<|endoftext|>", *long_words])]
    )
    encoded_df = docs_df.withColumn("ids", codec.encode("text"))
    for text, ids, decoded in encoded_df.select(
        "text", "ids", codec.decode("ids")
    ).collect():
        assert ids == reference_encode(text or "") and decoded == (text or "").encode()


def test_handles_unknown_token_ids_and_invalid_utf8(spark, encoders):
    codec, reference_encode = encoders
    ids_df = frame(spark, "ids array<int>", zip([None, [-1], [0, 10**6], [None], []]))
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        None
    ] * 4 + [b""]
    encoded_df = spark.range(1).select(codec.encode(lit(b"a\xff").cast("string")))
    assert encoded_df.first()[0] == reference_encode("a�")
