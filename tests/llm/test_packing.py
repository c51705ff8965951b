"""Tests for tokenization and packing against a reference tokenizer and a quadratic search."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nichescout.llm import arrays, tokens
from nichescout.llm.packing import (
    PackingRules,
    find_min_cost_cuts,
    pack_documents,
    build_padded_sequences,
)
from nichescout.llm.queries import packed_pieces
from nichescout.llm.tokens import TextEncoder, default_tokenizer_file
from tests.llm.corpus_helpers import (
    create_documents_df,
    generate_text,
    read_stored_rows,
)

FRAGMENTS = [
    *"a Z 7 . ' 's 'll é ß 中 😀 _ <|endoftext|> the".split(),
    *" \n\r\t\0\x1c\x85\xa0 ",
]


def load_reference_tokenizer(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return load_reference_tokenizer(default_tokenizer_file())


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def group_and_validate_sequences(pieces, window):
    """Group pieces by sequence, asserting that each sequence is contiguous and fits the window."""
    sequences = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        sequence = sequences[piece["sequence_id"]]
        assert piece["offset"] == sum(previous["length"] for previous in sequence)
        assert 0 < piece["length"] <= window - piece["offset"]
        sequence.append(piece)
    return list(sequences.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 5000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = TextEncoder(path)
    reference_encode = load_reference_tokenizer(path)
    fragments = st.lists(st.sampled_from(FRAGMENTS + [" ", "\n"] * 3), max_size=30).map(
        "".join
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(fragments | st.text(), min_size=1, max_size=6))
    def assert_matches_reference(texts):
        ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_trailing_whitespace_is_tokenized_independently_of_next_text(ids_of):
    texts = ["\n\n", "a", "b.\n\n", "", "é  ", "c\n\nd"]
    ids, end_offsets = TextEncoder(default_tokenizer_file()).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == list(
        map(ids_of, texts)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=40)
)
def test_min_cost_cuts_match_quadratic_search(steps):
    window = 10
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(cost for _, cost in steps)]))
    min_costs = {0: 0}
    for end in positions[1:]:
        costs = [
            cost + window - (end - start)
            for start, cost in min_costs.items()
            if end - start <= window
        ]
        min_costs[end] = min(costs) + penalties[end]

    cuts = find_min_cost_cuts(positions, list(penalties.values()), window)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= window
    assert (
        sum(window - (b - a) + penalties[b] for a, b in pairwise(cuts))
        == min_costs[positions[-1]]
    )


def test_edge_case_documents_round_trip_in_order(
    spark, ids_of, many_partitions, monkeypatch
):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 300)
    texts = [
        None,
        "",
        "<|endoftext|>",
        "x" * 3000,
        generate_text("long", 30_000),
        "\n\n",
        "😀. é",
    ]
    texts += [
        f"{generate_text(n, n % 23)}. {generate_text(-n, n % 5)}" for n in range(300)
    ]
    rows = [(None, "no id"), *enumerate(texts), (999, "twice"), (999, "twice")]
    shuffled_df = create_documents_df(
        spark, random.Random(0).sample(rows, len(rows)), "place", "stream"
    )
    pieces = pack_documents(shuffled_df, ["doc_id"], PackingRules(window=100)).collect()

    reassembled = []
    for piece in sum(group_and_validate_sequences(pieces, 100), []):
        if not piece["start"]:
            reassembled.append((piece["doc_id"], piece["doc_tokens"], []))
        assert piece["start"] == len(reassembled[-1][2]) and 4 * piece["length"] == len(
            piece["ids"]
        )
        reassembled[-1][2].extend(unpack_token_ids(piece["ids"]))
    assert reassembled == [
        (doc_id, len(ids_of(text)) + 1, [*ids_of(text), 1]) for doc_id, text in rows
    ]


def test_cuts_prefer_document_boundaries_then_sentence_boundaries(spark):
    sentence = " This is a sentence."
    documents_df = create_documents_df(
        spark, [sentence * 3, sentence * 3, sentence * 8]
    ).coalesce(1)
    sequences = group_and_validate_sequences(
        pack_documents(documents_df, rules=PackingRules(24)).collect(), 24
    )
    assert [
        [(piece["doc_id"], piece["length"]) for piece in sequence]
        for sequence in sequences
    ] == [[(0, 16)], [(1, 16)], [(2, 20)], [(2, 21)]]


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, ids_of):
    documents_df = create_documents_df(spark, ["a b c", "d e f g h", "i j k"]).coalesce(
        1
    )
    rows = sorted(
        build_padded_sequences(
            pack_documents(documents_df, rules=PackingRules(7)), 7
        ).collect()
    )
    assert [unpack_token_ids(row["ids"]) for row in rows] == [
        [*ids_of("a b c"), 1],
        [*ids_of("d e f g h"), 1, 0],
        [*ids_of("i j k"), 1],
    ]


def test_empty_input_produces_no_pieces(spark):
    assert pack_documents(create_documents_df(spark, []), ["doc_id"]).collect() == []


def test_corpus_is_packed_with_low_padding_overhead(spark, sample, ids_of):
    remaining_ids = {
        doc_id: [*ids_of(text), 1]
        for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text")
    }
    n_tokens = sum(map(len, remaining_ids.values()))
    sequences = group_and_validate_sequences(
        packed_pieces(spark, sample).collect(), 2048
    )
    for piece in sum(sequences, []):
        ids = remaining_ids[piece["doc_id"]]
        assert piece["start"] == piece["doc_tokens"] - len(ids)
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(ids[: piece["length"]], "<u4").tobytes()
        )
        del ids[: piece["length"]]
    assert not any(remaining_ids.values()) and n_tokens > 0.99 * 2048 * len(sequences)
