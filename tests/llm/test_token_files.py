import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_text
from tillhouse.llm import recipe, tokenizing
from tillhouse.llm.batches import Ragged
from tillhouse.llm.documents import read_corpus_table
from tillhouse.llm.pfor import pack, unpack
from tillhouse.llm.queries import token_stream
from tillhouse.llm.token_files import read_token_range, read_tokens, write_tokens

COUNTS = st.integers(0, 900)
FRAGMENTS = [
    *" \n\t\xa0\u2003\x1c\x85'é😀!.,<",
    "  ",
    "the",
    "'s",
    "42",
    "<|endoftext|>",
]


def get_tokenizer_path(name=recipe.TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_batch(encoder, texts):
    return (
        encoder.encode(Ragged.of_bytes(pa.array([text.encode() for text in texts])))
        .as_lists()
        .to_pylist()
    )


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.TextEncoder(Path(get_tokenizer_path()).read_text())


@given(COUNTS, st.integers(0, 32), st.sampled_from([0, 50, 90, 100]), COUNTS, COUNTS)
def test_pfor_round_trips_full_arrays_and_slices(count, bits, percentile, start, stop):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 1 << bits, count) >> rng.integers(0, bits + 1, count)
    packed = pack(values, percentile)
    assert unpack(packed).tolist() == values.tolist()
    assert unpack(packed, start, stop).tolist() == values[start:stop].tolist()


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(25_600) % 16
    values[::100] = 2**32 - 1
    assert (
        len(pack(values)) < 0.62 * len(values) < len(pack(values, percentile=100)) / 6
    )


def test_unpack_rejects_invalid_format():
    with pytest.raises(ValueError, match="no patched"):
        unpack(b"something else")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encode_batch(encoder, texts) == list(map(library, texts))


def test_word_cache_overflow_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 30)
    for seed in (1, 2, 1):
        assert encode_batch(encoder, [generate_text(seed, 3000)]) == [
            library(generate_text(seed, 3000))
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Two  Words", "", generate_text(1, 50)]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        encode_batch(tokenizing.TextEncoder(Path(path).read_text()), texts) == expected
    )


def test_token_files_contain_all_rows_in_doc_id_order(
    spark, library, tmp_path, like_a_cluster
):
    rows = EDGE_CASE_ROWS + [
        (seed * 7 % 100, generate_text(seed, 700)) for seed in range(100)
    ]
    write_tokens(
        create_corpus_df(spark, rows),
        f"{tmp_path}/tokens",
        get_tokenizer_path(),
        end_id=2,
    )
    stored_rows = read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    token_ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows]
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert Counter(zip((row.doc_id for row in stored_rows), token_ids)) == Counter(
        (row[0], (*library(row[1]), 2)) for row in rows
    )
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *map(len, token_ids[:-1])]
    ).tolist()
    stream = np.concatenate(token_ids)
    for start, stop in ((5, 9), (70_000, 250_000), (len(stream) - 3, len(stream) + 50)):
        assert np.array_equal(
            read_token_range(spark, f"{tmp_path}/tokens", start, stop),
            stream[start:stop],
        )


def test_empty_corpus(spark):
    assert recipe.export_tokens(create_corpus_df(spark, [])).collect() == []


def test_token_stream_checksums_match_reference_tokenizer(spark, library, data_root):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_corpus_table(spark, f"{data_root}/sf0.001")
        .select("doc_id", "text")
        .collect()
    ):
        token_ids = np.array([*library(text), 2], "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert sorted(token_stream(spark, f"{data_root}/sf0.001").collect()) == expected
