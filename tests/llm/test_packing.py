"""Test tokenization and packing against a reference tokenizer and a sequential bin packer."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forkcast.llm import queries, tokenizer
from forkcast.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_packs,
)
from forkcast.llm.tokenizer import BYTE_BPE_FILE, Encoder, resolve_vocabulary_file
from forkcast.operators.literals import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_texts,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


def load_reference_encoder(name=BYTE_BPE_FILE):
    model = Tokenizer.from_file(str(resolve_vocabulary_file(None, name)))
    model.encode_special_tokens = True
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return load_reference_encoder()


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


def assert_gapless(chunks, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        zip(chunks.sequence_id, chunks.offset, chunks.length)
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert (
        list(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )


@given(
    texts=st.lists(st.text(" \n\t\x1c\x85\u00a0\u2003\u3000'sat1.é—東🙂"), min_size=1)
)
@settings(deadline=None, derandomize=True, max_examples=300)
def test_cached_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encoder.encode(as_texts(texts)).to_pylist() == [
        encode(text) for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_each_tokenizer_matches_reference_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 100)
    encoder = Encoder(resolve_vocabulary_file(None, name))
    encode = load_reference_encoder(name)
    for seed in range(2):
        texts = [*EDGE_CASE_TEXTS, generate_text(seed, 2000)]
        assert encoder.encode(as_texts(texts)).to_pylist() == [
            encode(text) for text in texts
        ]


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
@settings(deadline=None, derandomize=True)
def test_plan_matches_sequential_shortest_pack_first(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fits = pack_lengths and pack_lengths[0] + length <= 32
        pack_lengths = sorted(
            [pack_lengths[0] + length, *pack_lengths[1:]]
            if fits
            else [length, *pack_lengths]
        )

    patterns = plan_packs(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.used == sum(
            length * repeats for length, repeats in pattern.parts
        )
        packed_counts.update(
            {length: repeats * pattern.packs for length, repeats in pattern.parts}
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)
    assert sorted(p.used for p in patterns for _ in range(p.packs)) == pack_lengths


def test_documents_round_trip_through_packed_sequences(spark, encode):
    exact_fit_text = " a" * 63
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                exact_fit_text,
                exact_fit_text + " a",
                generate_text(1, 20_000),
            ]
        )
    )
    texts[None] = "nameless"
    corpus_df = documents(spark, [*texts.items(), (3, texts[3])])
    corpus_df = with_conflicting_columns(corpus_df, "ids", "pieces")
    sequences_df = assemble_sequences(
        pack_chunks(chunk_documents(corpus_df, 64), 64), 64, pad_id=7
    )

    chunks_by_doc = defaultdict(list)
    for _, data, chunks in sequences_df.collect():
        ids = np.frombuffer(data, "<u4").tolist()
        assert len(ids) == 64 and set(ids[sum(chunk.length for chunk in chunks) :]) <= {
            7
        }
        for offset, length, doc_id, start in chunks:
            chunks_by_doc[doc_id].append((start, ids[offset : offset + length]))
    for doc_id, text in texts.items():
        reassembled_ids = [
            token for _, ids in sorted(chunks_by_doc[doc_id]) for token in ids
        ]
        assert reassembled_ids == (encode(text) + [1]) * (2 if doc_id == 3 else 1)


def test_manifest_covers_all_tokens_with_little_padding(
    spark, corpus_dir, corpus_texts, encode
):
    manifest = queries.packed_documents(spark, corpus_dir).toPandas()
    assert_gapless(manifest, 2048)
    assert manifest.length.sum() > 0.99 * 2048 * manifest.sequence_id.nunique()
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = np.array(encode(text) + [1], "<u4")
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    assert sorted(manifest.iloc[:, :5].itertuples(index=False)) == sorted(expected)


def test_packing_skewed_lengths_is_efficient_and_partition_independent(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, 5, id % 40 + 1) AS length"
    )
    packed_df = pack_chunks(chunks_df, 40)
    packed_pdf = packed_df.toPandas()
    assert_gapless(packed_pdf, 40)
    assert packed_pdf.length.sum() > 0.98 * 40 * packed_pdf.sequence_id.nunique()
    assert rows(pack_chunks(chunks_df.repartition(5), 40)) == rows(packed_df)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    chunks_df = with_conflicting_columns(
        literal_rows(spark, [(3,), (3,)], "length int"), "OFFSET"
    )
    packed_df = pack_chunks(chunks_df, 8)
    assert preserves_conflicting_columns(packed_df)
    assert rows(packed_df.select("sequence_id", "offset")) == [(0, 0), (0, 3)]


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_chunks(chunk_documents(documents(spark, [])))
    ).isEmpty()


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(literal_rows(spark, [(None,), (0,), (8,), (9,)], "length int"), 8)
