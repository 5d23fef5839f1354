import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm.arrays import sizes_to_offsets
from closebook.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from closebook.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    random_words,
    with_conflicting_columns,
)

# Synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "aa": "ba ke li mo nu ra".split(),
    "bb": "sch ung tz ö ich pf".split(),
    "cc": "да не ко ми ст".split(),
}


def make_text(language: str, n_words: int, seed: int = 0) -> str:
    return " ".join(random_words(random.Random(seed), n_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, make_text(lang, 80, doc_id), lang)
        for doc_id, lang in enumerate(["aa", "aa", "bb", "cc"] * 8)
    ]
    edge_case_rows = [
        (90, None, "aa"),
        (91, make_text("aa", 9), None),
        (None, "123", "digits"),
    ]
    return train_language_model(
        with_conflicting_columns(make_documents(spark, rows + edge_case_rows))
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets([3, 0, 7, 1, 7, 5, 0])

    def score_path(scores, path):
        return scores[list(path), range(len(path))].sum() - 2.5 * np.count_nonzero(
            np.diff(path)
        )

    for _ in range(5):
        scores = rng.integers(-6, 1, (3, offsets[-1])).astype(np.float32)
        scores[rng.integers(0, 3, 4), rng.choice(offsets[-1], 4, replace=False)] = (
            -np.inf
        )
        decoded = viterbi_decode(scores, offsets, 2.5)
        for start, end in itertools.pairwise(offsets):
            best_score = max(
                score_path(scores[:, start:end], path)
                for path in itertools.product(range(3), repeat=end - start)
            )
            assert score_path(scores[:, start:end], decoded[start:end]) == best_score


def test_labels_each_span_of_mixed_language_text(spark, model):
    segments = [
        ("aa", make_text("aa", 20, 1)),
        ("bb", make_text("bb", 60, 2).upper()),
        ("cc", "да"),
        ("aa", make_text("aa", 20, 3)),
    ]
    text = "😀 " + ". ".join(segment for _, segment in segments) + "!"
    labelled_df = identify_languages(
        make_documents(
            spark, [(1, text), (2, f"{make_text('aa', 9)} ö {make_text('aa', 9)}")]
        ),
        model,
    )
    mixed_row, single_foreign_word_row = labelled_df.collect()
    assert [
        (span.lang, text[span.start : span.end]) for span in mixed_row.lang_spans
    ] == segments
    letter_counts = [len(segment.replace(" ", "")) for _, segment in segments]
    assert (mixed_row.lang_pred, mixed_row.lang_score) == (
        "bb",
        letter_counts[1] / sum(letter_counts),
    )
    assert [span.lang for span in single_foreign_word_row.lang_spans] == ["aa"]
    assert "Exchange" not in get_executed_plan(labelled_df)


def test_handles_edge_case_rows(spark, model):
    cases = [
        (None, "und", 0.0),
        ("", "und", 0.0),
        ("́ 12 + 3́", "und", 0.0),
        ("漢字", "aa", 0.0),
        ("ЩЭЮ", "cc", 1.0),
        ("schöung", "bb", 1.0),
        ("bali " * 10_000 + "ungö " * 30_000, "bb", 0.75),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text, *_ in cases])
    )
    labelled_df = identify_languages(docs_df, model)
    assert labelled_df.select("text", "lang_pred", "lang_score").collect() == cases
    assert labelled_df.columns[
        : len(docs_df.columns)
    ] == docs_df.columns and model.languages == ["aa", "bb", "cc"]


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    empty_df = make_documents(spark, [])
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert identify_languages(make_documents(spark, [(1, "word")]), model).first()[
        -3:
    ] == ("und", 0.0, [])


def test_held_out_accuracy_on_sample_data(spark, sample):
    held_out_df = (
        document_languages(spark, str(sample))
        .filter("held_out")
        .join(read_table(spark, str(sample), "documents"), "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        >= 0.98
    )
