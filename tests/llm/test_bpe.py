"""Test the BPE transducer against tiktoken, and incremental decoding of arbitrary chunks."""

from __future__ import annotations

import base64
import random
import struct

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.bpe import Codec, Tokenizer, codec_of
from footfall.llm.newer_characters import mask_newer_characters
from footfall.llm.transducer import Transducer, IncrementalUtf8Decoder
from footfall.session import create_literal_df
from tests.llm import corpus
from tests.support import assert_same_rows


def load_token_ranks(tokenizer):
    lines = map(bytes.split, tokenizer.ranks.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_reference_encoder(tokenizer):
    encoding_kwargs = {
        "pat_str": tokenizer.pattern,
        "mergeable_ranks": load_token_ranks(tokenizer),
    }
    return tiktoken.Encoding(
        "test", special_tokens={}, **encoding_kwargs
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return build_reference_encoder(tokenizer)


@settings(deadline=None, max_examples=400)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("ae 's\n\r\x1c\x85\xa0-=0é")
)
def test_encoding_matches_reference_and_round_trips(tokenizer, expected_ids, text):
    codec = codec_of(tokenizer)
    assert codec.encode(text.encode()).tolist() == expected_ids(text)
    assert "".join(codec.decode_stream([token] for token in expected_ids(text))) == text


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_reference_for_all_code_points(
    tokenizer, expected_ids, kind
):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "t", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    expected = set(reference.decode(reference.encode_ordinary(all_chars)))
    assert set(regex.findall(kind, mask_newer_characters(all_chars))) == expected
    newer_chars_text = " ".join(
        f"a{char}'s" for char in sorted(set(regex.findall(kind, all_chars)) - expected)
    )
    assert codec_of(tokenizer).encode(
        newer_chars_text.encode()
    ).tolist() == expected_ids(newer_chars_text)


@pytest.mark.parametrize("seed", range(20))
def test_random_vocabularies_with_unreachable_and_misordered_tokens(seed):
    rng = random.Random(seed)
    merged_tokens = {
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))): None for _ in range(25)
    }
    tokens = [*(bytes([byte]) for byte in range(256)), *merged_tokens]
    tokenizer = Tokenizer(
        b"".join(
            b"%b %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    codec = Codec(tokenizer)
    reference_encode = build_reference_encoder(tokenizer)
    for _ in range(200):
        text = "".join(rng.choices("ab", k=rng.randrange(40)))
        assert codec.encode(text.encode()).tolist() == reference_encode(text)


@pytest.mark.parametrize("unit", ["a", "-", "ab", "theater", "日本"])
def test_lookahead_stays_bounded_under_cache_eviction(tokenizer, expected_ids, unit):
    transducer = Transducer(load_token_ranks(tokenizer), max_transitions=150)
    state = b""
    tokens = []
    for byte in (unit * 600).encode():
        state, emitted = transducer.feed(state, bytes([byte]))
        tokens += emitted
        assert len(state) <= 200
    assert [*tokens, *transducer.finish(state)] == expected_ids(unit * 600)


@given(
    st.lists(
        st.binary(max_size=3)
        | st.sampled_from([b"\xf0\x9f", b"\x98", b"\x80", b"\xe2"])
    )
)
def test_incremental_utf8_decoding_matches_one_shot_decoding(chunks):
    decoder = IncrementalUtf8Decoder()
    decoded = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_columns_round_trip_edge_case_and_long_texts(spark, tokenizer, expected_ids):
    long_text = corpus.random_text(random.Random(1), 250_000) + "🙂" * 5000
    rows = [*corpus.EDGE_CASE_ROWS, (1, long_text), (2, "<|endoftext|>\x00")]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    encoded_df = docs_df.withColumns(
        {"ids": tokenizer.encode("text"), "trip": tokenizer.round_trip("text")}
    )
    result_rows = encoded_df.withColumn("back", tokenizer.decode("ids")).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert row.ids == expected_ids(row.text or "")
        assert row.trip.packed_ids == struct.pack(f"<{len(row.ids)}I", *row.ids)
        assert row.back == row.trip.decoded == (row.text or "")
    assert docs_df.limit(0).select(tokenizer.encode("text")).collect() == []


def test_invalid_ids_decode_to_replacement_characters(spark, tokenizer, expected_ids):
    a_id, (partial_emoji_id, *_) = expected_ids("a")[0], expected_ids("🙂")
    rows = [(None,), ([],), ([a_id, None, -1, 10**6, a_id],), ([partial_emoji_id],)]
    decoded_df = create_literal_df(spark, rows, "ids array<int>").select(
        tokenizer.decode("ids")
    )
    assert_same_rows(decoded_df, [("",), ("",), ("a���a",), ("�",)])
