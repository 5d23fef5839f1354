import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closebook.llm.cutting_stock import plan_layouts, solve_relaxation
from closebook.llm.packing import assemble_sequences, pack_documents
from closebook.llm.queries import packed_pieces
from closebook.llm.tokens import _Encoder
from tests.llm.corpus import make_documents, random_words, with_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  ΟΔΟΣ é ́x İ\xa0a b\x1cc 😀 12",
    "a<|endoftext|>b <|startoftext|>",
]


def vocabulary(name: str = "word_bpe_49k") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def check_packing_and_get_lengths(pieces, rows, capacity, tokenizer_file):
    """Assert that every token is packed exactly once with no gaps between pieces, and return the sequence lengths."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded_docs = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]
    packed_tokens = Counter()
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
        assert (
            piece.offset == seq_lengths[piece.sequence_id]
            and piece.length == len(ids) > 0
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )
    return list(seq_lengths.values())


def test_column_generation_beats_first_fit_decreasing():
    # On these lengths, first-fit decreasing needs 11/9 times the optimal number of sequences.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sorted(plan_layouts(histogram, 100)) == [
        ((27, 27, 23, 23), 3000),
        ((51, 26, 23), 6000),
    ]


def test_lp_relaxation_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211.0, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)


@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 9) | st.integers(1, 10**10)),
    st.sampled_from([7, 33, 100]),
)
@settings(deadline=None)
def test_layouts_cover_histogram_exactly(histogram, n_classes):
    length_counts = Counter()
    for lengths, repeats in plan_layouts(histogram, 100, n_classes):
        assert repeats > 0 and 0 < sum(lengths) <= 100
        length_counts.update(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert length_counts == histogram


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_packs_every_token_exactly_once(spark, name):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randint(1, 60))))
        for doc_id in range(600)
    ]
    rows += [(doc_id, "the same short text") for doc_id in range(600, 1200)]
    rows += [
        rows[0],
        (-1, " ".join(random_words(rng, 30_000))),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    pieces_df = pack_documents(
        with_conflicting_columns(make_documents(spark, rows)),
        vocabulary(name),
        1,
        capacity=128,
    )
    seq_lengths = check_packing_and_get_lengths(
        pieces_df.collect(), rows, 128, vocabulary(name)
    )
    assert sum(seq_lengths) >= 0.995 * 128 * (len(seq_lengths) - 1)


@pytest.mark.parametrize("added", [[], ["ab"]])
def test_lowercase_word_fast_path_matches_tokenizer(added):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(vocabulary())
    tokenizer.add_tokens(added)
    # Synthetic words: one alphabet has only lowercase letters, the other mixes in other characters.
    alphabets = ["abehnrstzßéñÿ  ", "abehnstéÉA'.7\u0301\xa0 \n"]
    texts = [
        "".join(rng.choices(alphabet, k=300))
        for alphabet in alphabets
        for _ in range(100)
    ] + EDGE_CASE_TEXTS[1:]
    encoder = _Encoder(tokenizer.to_str())
    assert encoder.keeps_small_words == (not added)
    for batch in (texts, ["small words"], ["12 !"], [""]):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(batch)).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


@pytest.mark.parametrize(("max_padding", "sequences"), [(0, 36), (1, 64)])
def test_splits_poorly_fitting_documents_only_when_padding_is_limited(
    spark, max_padding, sequences
):
    rows = [(doc_id, "word " * 8) for doc_id in range(64)]
    pieces_df = pack_documents(
        make_documents(spark, rows),
        vocabulary(),
        1,
        capacity=16,
        max_padding=max_padding,
    )
    assert (
        len(check_packing_and_get_lengths(pieces_df.collect(), rows, 16, vocabulary()))
        == sequences
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces = [(0, 3, [4]), (0, 0, [1, 2, 3]), (1, 0, [5, 6, 7])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in pieces
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = sorted(assemble_sequences(pieces_df, 9, 8).collect())
    actual = [
        (row.offsets, np.frombuffer(row.ids, "<u4").tolist()) for row in sequences
    ]
    assert actual == [([0, 3], [1, 2, 3, 4]), ([0], [5, 6, 7, 9, 9, 9, 9, 9])]


@pytest.mark.parametrize("shared_id", [None, 7])
def test_packing_with_duplicate_ids_is_order_independent(spark, shared_id):
    rows = [(shared_id, " ".join(str(number))) for number in range(100, 700)]
    forward_df, reversed_df = (
        pack_documents(make_documents(spark, input_rows), vocabulary(), 1, 16)
        for input_rows in (rows, rows[::-1])
    )
    assert Counter(forward_df.collect()) == Counter(reversed_df.collect())


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_documents(spark, []), vocabulary(), 1).isEmpty()


def test_packing_efficiency_on_sample_data(spark, sample):
    n_tokens, n_sequences = (
        packed_pieces(spark, str(sample))
        .agg(F.sum("length"), F.count_distinct("sequence_id"))
        .first()
    )
    assert n_tokens >= 0.99 * 2048 * n_sequences
