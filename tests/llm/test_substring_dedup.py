import random
import re
from collections import Counter

import pytest

from closebook.llm import substring_dedup
from closebook.llm.frames import WORD_PATTERN
from closebook.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import make_documents, random_words, with_conflicting_columns


def brute_force_dedup(rows, window):
    """Yield (doc_id, word count, maximal removed intervals, remaining words) for each row."""
    tokenised_docs = [
        (doc_id, tuple(re.findall(WORD_PATTERN, text))) for doc_id, text in rows
    ]
    min_doc_id_by_ngram = {}
    for doc_id, words in sorted(tokenised_docs):
        for start in range(len(words) - window + 1):
            min_doc_id_by_ngram.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenised_docs:
        mask = ["."] * len(words)
        for start in range(len(words) - window + 1):
            if min_doc_id_by_ngram[words[start : start + window]] < doc_id:
                mask[start : start + window] = "x" * window
        intervals = tuple(run.span() for run in re.finditer("x+", "".join(mask)))
        yield doc_id, len(words), intervals, tuple(
            word for word, flag in zip(words, mask) if flag == "."
        )


def assert_matches_brute_force(spark, rows, window):
    deduped_rows = remove_repeated_passages(
        make_documents(spark, rows), window
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.removed)),
            tuple(re.findall(WORD_PATTERN, row.text)),
        )
        for row in deduped_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, window))
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed)
        for row in deduped_rows
    )


@pytest.mark.parametrize("window", [1, 6])
def test_dense_duplicates_match_brute_force_when_buckets_are_read_in_batches(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_AT_ONCE", 10)
    rng = random.Random(window)
    doc_ids = [-(2**63), 2**63 - 1, *rng.choices(range(-40, 40), k=90)]
    assert_matches_brute_force(
        spark,
        [
            (
                doc_id,
                " ".join(rng.choices(["a", "A", "é", "a\xa0a"], k=rng.randint(0, 60))),
            )
            for doc_id in doc_ids
        ],
        window,
    )


def test_frequent_passage_and_long_document_match_brute_force(spark):
    rng = random.Random(0)
    passage = random_words(rng, 50)
    long_doc_words = random_words(rng, 150_000)
    rows = [
        (
            doc_id,
            " ".join(
                random_words(rng, 30)
                + passage[: 49 + doc_id % 2]
                + random_words(rng, 30)
            ),
        )
        for doc_id in range(200, 0, -1)
    ]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            (500, " ".join(long_doc_words + passage)),
            (501, "\n".join(long_doc_words[-70:])),
        ],
        50,
    )


def test_handles_whitespace_and_edge_case_rows(spark):
    rows = [
        (1, "a b c a b"),
        (1, "a b c a b"),
        (2, " x\n\na\tb  y\r\nb c"),
        (3, None),
        (4, ""),
        (None, "a b"),
        (5, "a b"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduped_df = remove_repeated_passages(docs_df, 2)
    assert deduped_df.orderBy("doc_id").select(
        "text", "n_words", "n_removed", "cut", "repeated"
    ).collect() == [
        (*row, "extra", "extra")
        for row in [
            ("a b", 2, 0),
            *[("a b c a b", 5, 0)] * 2,
            (" x\n\ny\r\n", 6, 4),
            (None, 0, 0),
            ("", 0, 0),
            ("", 2, 2),
        ]
    ]
    assert deduped_df.columns == [*docs_df.columns, "n_words", "n_removed", "removed"]
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()
