import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swelter.llm import vocabularies
from swelter.llm.configurations import Plan, fill_best_fit, plan_sequences
from swelter.llm.frames import stored_order
from swelter.llm.packing import (
    VOCABULARY,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from swelter.llm.queries import packed_documents, packing_manifest, read_corpus
from swelter.llm.vocabularies import Encoder, read_vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCS_SCHEMA, documents, prose, with_conflicting_columns
from tests.rows import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ΟΔΟΣ İ é ́x",
    "a<|endoftext|> <|ENDOFTEXT|>",
    "\xa0 a b\x1c\x00 1234",
]


def encode_with_reference_tokenizer(
    texts, vocabulary: str = VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_vocabulary(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def count_contiguous_sequences(chunks, capacity: int) -> int:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, end = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and end <= capacity
    return len(sequences)


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_despite_cache_overflow(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(vocabularies, "MAX_CACHED_WORDS", 300)
    encoder = Encoder(read_vocabulary(vocabulary))
    for texts in (
        [None],
        *([*EDGE_CASE_TEXTS, prose(200, seed, vocabulary=500)] for seed in range(5)),
    ):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == encode_with_reference_tokenizer(texts, vocabulary)


@settings(deadline=None, max_examples=40, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=24))
def test_plan_allocates_exactly_one_slot_per_chunk(counts):
    slots = Counter()
    for configuration, n_sequences in plan_sequences(np.array([0, *counts])).items():
        assert n_sequences > 0 and 0 < sum(
            length * n_chunks for length, n_chunks in configuration
        ) <= len(counts)
        slots.update(
            {length: n_sequences * n_chunks for length, n_chunks in configuration}
        )
    assert slots == Counter(dict(enumerate(counts, start=1)))


def test_plan_is_near_optimal_on_best_fit_worst_case():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = 6000, 6000, 6000, 12000
    assert (
        fill_best_fit(Plan(), counts).total() == 11_000
        and plan_sequences(counts).total() <= 9_010
    )


def test_sequences_preserve_all_token_ids(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(7, "a " * 15)] * 2,
        (8, "a " * 16),
        (9, prose(20_000, 1)),
    ]
    packed_df = pack_chunks(
        tokenize_and_chunk(
            with_conflicting_columns(make_dataframe(spark, rows, DOCS_SCHEMA)),
            capacity=16,
        ),
        capacity=16,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length].tolist())
        for row in chunks
    ]
    expected = [
        (doc_id, start // 16, start, [*ids, 0][start : start + 16])
        for (doc_id, _), ids in zip(
            rows[:-1], encode_with_reference_tokenizer(text for _, text in rows[:-1])
        )
        for start in range(0, len(ids) + 1, 16)
    ]
    assert_same_rows([chunk for chunk in actual if chunk[0] != 9], expected)
    long_doc_tokens = [
        token
        for chunk in sorted(chunk for chunk in actual if chunk[0] == 9)
        for token in chunk[-1]
    ]
    assert long_doc_tokens == [
        *encode_with_reference_tokenizer([rows[-1][1]])[0],
        0,
    ] and count_contiguous_sequences(chunks, 16) == len(sequences)


def test_packed_documents_is_within_one_sequence_of_lower_bound(
    spark, medium_warehouse
):
    docs = read_corpus(spark, medium_warehouse).collect()
    chunks = packed_documents(spark, medium_warehouse).collect()
    expected = [
        (
            doc.doc_id,
            start,
            zlib.crc32(np.array([*ids, 0][start : start + 2048], "<u4")),
        )
        for doc, ids in zip(
            docs, encode_with_reference_tokenizer(doc.text for doc in docs)
        )
        for start in range(0, len(ids) + 1, 2048)
    ]
    assert_same_rows(
        [(chunk.doc_id, chunk.start, chunk.ids_crc32) for chunk in chunks], expected
    )
    assert (
        count_contiguous_sequences(chunks, 2048)
        <= math.ceil(sum(chunk.length for chunk in chunks) / 2048) + 1
    )


def test_sequence_order_follows_chunk_positions(spark):
    chunks_df = spark.range(60_000).selectExpr(
        "-id AS position", "if(id % 3 = 0, 32, pmod(hash(id), 32) + 1) AS length"
    )
    packed = pack_chunks(with_conflicting_columns(chunks_df), capacity=32).collect()
    lower_bound = math.ceil(sum(chunk.length for chunk in packed) / 32)
    assert (
        count_contiguous_sequences(packed, 32)
        == max(chunk.sequence_id for chunk in packed) + 1
        < 1.005 * lower_bound
    )
    assert (
        np.corrcoef(
            [(chunk.position, chunk.sequence_id) for chunk in packed], rowvar=False
        )[0, 1]
        > 0.99
    )


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id % 1000 AS doc_id", "id % 1000 % 13 + 1 AS length", "map(1, 2) AS extra"
    )
    assert_same_rows(
        *(pack_chunks(chunks_df.repartition(n), capacity=16).collect() for n in (1, 7))
    )


def test_stored_order_matches_write_order(spark, tmp_path):
    spark.range(0, 5000, numPartitions=12).filter("id % 7 < id / 600").write.parquet(
        f"{tmp_path}/rows"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/rows")
    for df in (stored_df, stored_df.join(stored_df, "id").orderBy("id")):
        sorted_rows = sorted(df.select(stored_order(df), "id").collect())
        assert (
            [row[1:] for row in sorted_rows]
            == stored_df.orderBy("id").collect()
            != stored_df.collect()
        )


def test_empty_input_produces_no_sequences(spark):
    assert packing_manifest(documents(spark, [])).collect() == []


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_chunks(make_dataframe(spark, [(length,)], "length bigint"), capacity=16)
