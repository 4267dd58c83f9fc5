"""Test BPE encoding and decoding against the `tokenizers` library."""

import hashlib
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbroute.llm.bpe import ByteLevelCodec, decode_ids, encode_texts, read_codec
from ebbroute.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from ebbroute.llm.vocabulary import WordEncoder, read_tokenizer, tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text, table_rows

FRAGMENTS = [
    *"aaeéÉ×ßİΣ漢😀10.,!'|<(=-  \n\n\t\r\x00\x1c\x85\xa0\u2003\u0301",
    *("'s", "'ll", " the", "tion", "<|endoftext|>", "<|startoftext|>", "<|end"),
]
RUNS = st.builds(
    str.__mul__,
    st.sampled_from(FRAGMENTS),
    st.sampled_from([1, 1, 1, 1, 2, 3, 70, 301]),
)
TEXTS = st.lists(RUNS, max_size=40).map("".join)


@pytest.fixture(scope="module")
def codec():
    return ByteLevelCodec(read_codec(tokenizer_path(BYTE_TOKENIZER)))


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def encoder(request):
    return WordEncoder(read_tokenizer(tokenizer_path(request.param)))


def library_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXTS | st.text() | st.none(), min_size=1, max_size=4))
def test_word_encoder_matches_library(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
    assert actual == [library_ids(encoder.tokenizer, text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(text=TEXTS, splits=st.lists(st.floats(0, 1), min_size=1, max_size=5))
def test_concatenated_chunks_match_full_text_encoding(codec, text, splits):
    offsets = [
        0,
        *sorted(round(fraction * len(text)) for fraction in splits),
        len(text),
    ]
    chunks = [
        codec.encode(pa.array([text[start:stop]]))[0]
        for start, stop in pairwise(offsets)
    ]
    assert codec.concatenate(chunks).tolist() == library_ids(codec.tokenizer, text)


@pytest.mark.parametrize("leaf_bytes", [200, 32_768])
def test_edge_case_rows_round_trip(spark, codec, leaf_bytes):
    long_rows = [
        (4, generate_text(4, 9000)),
        (5, "a" * 40_001),
        (None, "漢😀<|endoftext|>" * 90),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, " x "),
        (4, "same id"),
        (4, generate_text(5, 90)),
        *long_rows,
        *long_rows,
    ]
    path = tokenizer_path(BYTE_TOKENIZER)
    encoded_df = encode_texts(
        documents(spark, rows), path, leaf_bytes=leaf_bytes, round_trip=True
    )
    expected = [
        (doc_id, library_ids(codec.tokenizer, text), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(encoded_df, expected)


def test_decoding_arbitrary_ids_matches_library(spark, codec):
    id_lists = [[], [50256, 64], [162, 64, 222], [60_000, 65]]
    rows = [
        (ids, codec.tokenizer.decode(ids, skip_special_tokens=False))
        for ids in id_lists
    ]
    rows += [(None, ""), ([None, -1, 64], "a")]
    encoded_df = spark.createDataFrame(rows, "ids array<long>, expected string")
    decoded_df = decode_ids(encoded_df, tokenizer_path(BYTE_TOKENIZER))
    assert_same_rows(decoded_df.drop("ids"), [(text, text) for _, text in rows])


def test_round_trip_report_digests_match_library(spark, small_tables, codec):
    def build_expected_row(doc_id, text):
        ids = library_ids(codec.tokenizer, text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    rows = table_rows(small_tables, "documents", "doc_id", "text")
    assert_same_rows(
        bpe_round_trip(spark, small_tables), [build_expected_row(*row) for row in rows]
    )


def test_handles_empty_input_and_rejects_lossy_tokenizer(spark):
    assert encode_texts(documents(spark, []), tokenizer_path(BYTE_TOKENIZER)).isEmpty()
    with pytest.raises(ValueError, match="do not spell out"):
        read_codec(tokenizer_path(WORD_TOKENIZER))
