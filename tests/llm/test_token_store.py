import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from somasift.errors import ConfigError
from somasift.llm.arrays import mix64
from somasift.llm.byte_bpe import Encoder
from somasift.llm.perfect_hash import fingerprint_to_bucket, find_pilots, slot_by_pilot
from somasift.llm.queries import read_table, stored_token_ids
from somasift.llm.token_store import TokenStore, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    with_edge_case_ids,
)
from tests.support import make_df

EDGE_CASE_FRAGMENTS = [
    *" \n\t'stlA1.é\x1c\x85\u00a0\u1680\u2003\u205f\u3000",
    "<|endoftext|>",
    "w" * 20,
]


@pytest.fixture(scope="module")
def encode(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def cramped_encoder(byte_tokenizer):
    return Encoder(Path(byte_tokenizer).read_bytes(), n_slots=64)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_chunk_encoding_matches_full_text_encoding(
    cramped_encoder, encode, texts
):
    ids, offsets = cramped_encoder.encode(pa.array(texts), 0)
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("n_keys", [1, 2, 3, 4, 10, 50_000])
def test_hash_is_perfect_and_minimal(n_keys):
    keys = mix64(np.arange(n_keys))
    slots = slot_by_pilot(
        keys, find_pilots(keys)[fingerprint_to_bucket(keys, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


def test_stored_token_ids_match_reference_tokenizer(spark, small, encode):
    expected, start = {}, 0
    for doc_id, text in sorted(
        collect_by_id(read_table(spark, small, "documents"), "text").items()
    ):
        ids = np.array(encode(text), "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert (
        collect_by_id(stored_token_ids(spark, small), "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_edge_case_rows_round_trip_by_key_and_as_stream(
    spark, tmp_path, byte_tokenizer, encode
):
    rng = random.Random(2)
    texts = dict(
        zip(range(-4, 100), [*EDGE_CASE_TEXTS, " ".join(generate_words(rng, 150_000))])
    )
    texts |= {rng.getrandbits(63): f"text {n}" for n in range(40)}
    store_dir = tmp_path / "token store"
    write_token_store(
        make_documents_df(spark, with_edge_case_ids(texts)),
        byte_tokenizer,
        str(store_dir),
        0,
    )
    expected = {doc_id: encode(texts[doc_id]) for doc_id in sorted(texts)}

    stream = b"".join(
        shard.read_bytes() for shard in sorted(store_dir.glob("shards/*.bin"))
    )
    assert np.frombuffer(stream, "<u2").tolist() == sum(expected.values(), [])
    store = TokenStore.open(spark, str(store_dir))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts} == expected
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1100))

    keys_df = make_df(spark, "doc_id long", [(-4,), (1,), (1,), (3,), (999,), (None,)])
    fetched = collect_by_id(store.fetch(keys_df), "ids")
    assert {
        key: np.frombuffer(ids, "<u4").tolist() for key, ids in fetched.items()
    } == {key: expected[key] for key in (-4, 1, 3)}


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, out, byte_tokenizer):
    store = write_token_store(make_documents_df(spark, []), byte_tokenizer, out, 0)
    assert store.get(1) is None
    assert store.fetch(make_documents_df(spark, [(1, "a")])).count() == 0
    with pytest.raises(ConfigError):
        write_token_store(make_documents_df(spark, []), byte_tokenizer, out, 0)
