"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from shelfcast.llm.bpe import (
    merge_leaf_tokens,
    decode_tokens,
    encode_documents,
    split_into_leaves,
)
from shelfcast.llm.bpe_codec import BytePairCodec
from tests.llm.corpora import generate_texts, table, with_edge_case_rows
from tests.support import get_query_plan

FRAGMENTS = [*" \n\t\r\x1c\x85\u00a0\u2003\u3000'.,-=01aAé😀漢€"]
FRAGMENTS += ["  ", "the", "'s", "'ll", "ing", " re", "<|endoftext|>", "<|end"]
LONG_RUN_TEXTS = [
    "b" + "a" * 2000,
    "\n" * 999 + "x",
    *(unit * 1001 for unit in ("a", " ", "=", "😀漢", "1234567", "'s")),
]


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_batch_matches_reference(codec, tokenizer):
    texts = [
        "",
        *generate_texts(random.Random(1), FRAGMENTS, 4000, 12),
        *LONG_RUN_TEXTS,
        None,
    ]
    assert codec.encode_batch(pa.array(texts)).to_pylist() == [
        get_token_ids(tokenizer, text) for text in texts
    ]
    assert codec.encode_batch(pa.array(["", None])).to_pylist() == [[], []]


def test_token_pair_merges_match_reference(codec, tokenizer):
    rng = random.Random(2)
    vocab_size = tokenizer.get_vocab_size()
    texts = [
        tokenizer.decode([token_id, rng.randrange(vocab_size)])
        for token_id in range(vocab_size)
    ]
    assert codec.encode_batch(pa.array(texts)).to_pylist() == [
        get_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("leaf_characters", [7, 150])
def test_merged_leaf_tokens_match_full_text_encoding(codec, tokenizer, leaf_characters):
    for text in [
        *generate_texts(random.Random(3), FRAGMENTS, 60, 600),
        *LONG_RUN_TEXTS,
    ]:
        leaf_tokens = [
            codec.encode(leaf.encode())
            for leaf in split_into_leaves(text, leaf_characters)
        ]
        assert merge_leaf_tokens(codec, leaf_tokens).tolist() == get_token_ids(
            tokenizer, text
        )


def test_encodes_very_long_whitespace_run(codec, tokenizer):
    text = "\n" * 1_200_001 + "x"
    assert codec.encode(text.encode()).tolist() == get_token_ids(tokenizer, text)


def test_decode_batch_matches_reference(codec, tokenizer):
    rng = random.Random(4)
    sequences = [
        rng.choices([*range(300), 50256, 60000], k=rng.randrange(9)) for _ in range(500)
    ]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert codec.decode_batch(
        pa.array([*sequences, None, [None, -1, 64]])
    ).to_pylist() == [*expected, "", "a"]


def test_round_trips_short_long_and_edge_case_documents(spark, codec, tokenizer):
    rows = with_edge_case_rows(
        [
            *LONG_RUN_TEXTS,
            *generate_texts(random.Random(5), FRAGMENTS, 30, 300),
            "many words é " * 30_000,
        ]
    )
    encoded_df = encode_documents(
        table(spark, rows), codec, leaf_characters=400, round_trip=True
    )
    assert get_query_plan(encoded_df).count("run(") == 4
    decoded_df = encoded_df.withColumn(
        "decoded_apart", decode_tokens("token_ids", codec)
    )
    actual = Counter(
        (doc_id, tuple(ids), *texts) for doc_id, ids, *texts in decoded_df.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(get_token_ids(tokenizer, text)), text or "", text or "")
        for doc_id, text in rows
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(tokenizer_file.with_name("word_bpe_49k.json"))
