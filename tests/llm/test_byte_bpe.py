import os
import random
import sys

import pytest
import tiktoken

from tests.llm.corpora import make_docs_df, make_mixed_corpus
from tickloom.llm.byte_bpe import BytePairCodec, read_ranks, build_sentencepiece_model
from tickloom.llm.pre_tokens import SPLIT_PATTERN

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def tiktoken_encoding(tokens: list[bytes]) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, file):
    rng = random.Random(3)
    alphabet = [*"aeinst'  \n\t\r0189.,-=", *"\x00\x1c\x1f\x85\xa0 ▁́é中٣²\U0001f600"]
    texts = ["".join(rng.choices(alphabet, k=80)) for _ in range(300)]
    texts += ["<|endoftext|> <unk> <s>", "it's  they'LL   \n\n x ", "=" * 999]
    characters = [
        chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF
    ]
    texts += ["'s ".join(characters[start::8]) for start in range(8)]
    rng.shuffle(texts)
    rows = make_mixed_corpus() + list(enumerate(texts))

    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file))
    reference_encoding = tiktoken_encoding(tokens)
    codec = BytePairCodec(spark, tokens)
    encoded_df = make_docs_df(spark, rows).withColumn("ids", codec.encode("text"))
    actual = encoded_df.select("ids", codec.decode("ids")).collect()
    for (_, text), (ids, decoded) in zip(rows, actual, strict=True):
        assert ids == reference_encoding.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_batch_of_null_and_empty_texts_encodes_to_empty_lists(spark):
    blank_docs = make_docs_df(spark, [(1, None), (2, "")]).coalesce(1)
    actual = blank_docs.select(
        BytePairCodec(spark, SINGLE_BYTES).encode("text")
    ).collect()
    assert [row[0] for row in actual] == [[], []]


def test_lists_with_unknown_ids_decode_to_null(spark):
    id_lists = [[256, 99], [], None, [97, None], [257], [-1]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    codec = BytePairCodec(spark, [*SINGLE_BYTES, b"ab"])
    decoded = df.select(codec.decode("ids")).collect()
    assert [row[0] for row in decoded] == [b"abc", b"", *[None] * 4]
    assert (
        make_docs_df(spark, []).select(codec.decode(codec.encode("text"))).collect()
        == []
    )


def test_rejects_vocabulary_missing_a_single_byte_token():
    with pytest.raises(ValueError, match="every single byte"):
        build_sentencepiece_model(SINGLE_BYTES[1:])
