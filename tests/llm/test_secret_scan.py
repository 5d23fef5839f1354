"""Tests for secret detection and masking. All passwords, keys and tokens in this file are synthetic."""

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from closebook.llm.queries import secret_findings
from closebook.llm.secret_scan import (
    find_secrets,
    generate_training_samples,
    mask_secrets,
    train_randomness_model,
)
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    random_words,
    with_conflicting_columns,
)

SAMPLES_SCHEMA = "sample string, is_random boolean"
HEX = "0123456789abcdef" * 2
RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
IDENTIFIER_WORDS = "get set user account request handler factory buffer config manager stream reader index value default".split()


def brute_force_scan(text):
    findings = [
        (match.start(), rule_idx, (kind, *match.span(), match.start(group)))
        for rule_idx, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [finding for *_, finding in sorted(findings)]


def random_identifier(rng):
    words = rng.sample(IDENTIFIER_WORDS, 5)
    return rng.choice(
        [
            "_".join(words),
            "".join(word.title() for word in words),
            "_".join(words).upper(),
        ]
    )


def random_secret(rng):
    return "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_randomness_model(generate_training_samples(make_documents(spark, [])))


def test_patterns_match_brute_force(spark, untrained):
    rng = random.Random(0)
    fragments = ["Token", "API_key", "paſſword", "=", " : ", '"', "abc.1234", "x"]
    fragments += ["AKIA", "ABCDEF123456", HEX, HEX[1:], "😀é", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(600)]
    texts += [None, "token=token =abcdefgh", f"é {HEX} " * 20_000]
    scanned_df = find_secrets(
        with_conflicting_columns(
            make_documents(spark, [(None, text) for text in texts])
        ),
        untrained,
    )
    assert [row.secrets for row in scanned_df.select("secrets").collect()] == [
        brute_force_scan(text) for text in texts
    ]


def test_log_likelihood_ratio_matches_smoothed_markov_chains(spark):
    samples = [
        ("ab", True),
        ("aa", False),
        ("aab", False),
        (None, True),
        ("zz", None),
        ("", True),
    ]
    model = train_randomness_model(spark.createDataFrame(samples, SAMPLES_SCHEMA))
    # Laplace smoothing adds a pseudocount of one to every transition between the 67 states.
    expected = math.log((2 / 68) / (3 / 69)) + math.log((2 / 68) / (2 / 70))
    assert spark.range(1).select(model.log_likelihood_ratio(F.lit("ab"))).first()[
        0
    ] == pytest.approx(expected)


def test_distinguishes_held_out_secrets_from_identifiers(spark):
    rng = random.Random(1)
    samples = [
        (random_secret(rng), True) if i % 2 else (random_identifier(rng), False)
        for i in range(2400)
    ]
    model = train_randomness_model(
        spark.createDataFrame(samples[:2000], SAMPLES_SCHEMA)
    )
    scanned_df = find_secrets(
        make_documents(spark, [(1, f"ü {sample}.") for sample, _ in samples[2000:]]),
        model,
    )
    expected = [
        [("random", 2, 2 + len(sample), 2)] if is_random else []
        for sample, is_random in samples[2000:]
    ]
    assert [row.secrets for row in scanned_df.collect()] == expected


def test_model_trained_on_corpus_does_not_mask_long_benign_words(spark):
    rng = random.Random(2)
    corpus_df = make_documents(
        spark,
        [(doc_id, " ".join(random_words(rng, 300))) for doc_id in range(60)]
        + [(None, None)],
    )
    model = train_randomness_model(
        generate_training_samples(with_conflicting_columns(corpus_df))
    )
    benign_text = " ".join(
        [
            "".join(random_words(rng, 9)),
            "_".join(random_words(rng, 7)),
            "2027010612000000",
        ]
    )
    assert (
        mask_secrets(
            make_documents(spark, [(1, f"{benign_text} {random_secret(rng)}")]), model
        )
        .first()
        .text
        == f"{benign_text} [SECRET]"
    )


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark, untrained):
    cases = {
        f'😀 token = "{HEX}" é AKIAABCDEFGH1234': '😀 token = "[SECRET]" é [SECRET]',
        f"{HEX} and passwd:x.{HEX}.y.{HEX}.z, end": "[SECRET] and passwd:[SECRET], end",
        f"é {HEX}\n" * 20_000: "é [SECRET]\n" * 20_000,
        "token=short": "token=short",
        "": "",
        None: None,
    }
    docs_df = with_conflicting_columns(
        make_documents(spark, [(1, text) for text in cases])
    )
    masked_df = mask_secrets(docs_df, untrained)
    assert masked_df.select("text", "secrets").collect() == [
        (text, "extra") for text in cases.values()
    ]
    assert (
        masked_df.columns == docs_df.columns
        and mask_secrets(docs_df.limit(0), untrained).isEmpty()
    )


def test_query_matches_brute_force_without_python_udfs_or_shuffles(spark, sample):
    findings_df = secret_findings(spark, str(sample))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(findings_df))
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for row in findings_df.collect():
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end, _ in brute_force_scan(texts[row.doc_id])
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected_spans
        assert row.n_assign + row.n_access + row.n_hex == len(expected_spans)
