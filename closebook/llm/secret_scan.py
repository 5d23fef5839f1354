"""Secret detection and masking using only Spark built-in functions.

Regexes detect secrets with a known format. To detect the rest, every long token is scored by two character-level Markov
models, one trained on random strings and one on ordinary identifiers. A token is reported if the log-likelihood ratio
clearly favours the random model. A scan is a single projection and requires no shuffle.
"""

import json
import math
import operator
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.evaluation import let
from closebook.llm.frames import in_hash_sample, sanitize_text

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Known secret formats: credential assignments, cloud access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = r"[0-9a-f]{32,}"

# The Markov models have a start state plus one state per token character.
_ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
_NUM_STATES = len(_ALPHABET) + 1
_TOKEN_CHAR_PATTERN = r"[A-Za-z0-9+/_-]"
_MIN_TOKEN_LENGTH = 16

_FINDINGS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, secret_start: int>>"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Token classifier that stores a log-likelihood ratio (random vs. ordinary) for each state transition.

    A token is classified as random if its total reaches both `min_ratio` and `min_ratio_per_character` times its length.
    """

    log_ratios: tuple[float, ...]
    min_ratio: float = 12.0
    min_ratio_per_character: float = 0.5

    def is_random(self, token: Column) -> Column:
        threshold = F.greatest(
            F.lit(self.min_ratio), F.length(token) * self.min_ratio_per_character
        )
        return self.log_likelihood_ratio(token) >= threshold

    def log_likelihood_ratio(self, token: Column) -> Column:
        log_ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _get_transition_indices(token),
            F.lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )


def train_randomness_model(samples_df: DataFrame) -> RandomnessModel:
    """Fit both models to all rows of `samples` (sample string, is_random boolean). Rows with a null are ignored.

    A step from a state that either class has never shown counts as no evidence, so a model without samples of both
    classes reports nothing.
    """
    transitions_df = samples_df.select(
        "is_random", F.explode(_get_transition_indices(F.col("sample"))).alias("step")
    ).dropna()
    counts = {label: [0] * _NUM_STATES**2 for label in (True, False)}
    for is_random, transition, count in (
        transitions_df.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][transition] = count
    log_ratios = []
    for start in range(0, _NUM_STATES**2, _NUM_STATES):
        random_counts, ordinary_counts = (
            counts[True][start : start + _NUM_STATES],
            counts[False][start : start + _NUM_STATES],
        )
        scale, seen_in_both = (sum(ordinary_counts) + _NUM_STATES) / (
            sum(random_counts) + _NUM_STATES
        ), any(random_counts) and any(ordinary_counts)
        log_ratios += [
            (
                math.log((num_random + 1) / (num_ordinary + 1) * scale)
                if seen_in_both
                else 0.0
            )
            for num_random, num_ordinary in zip(random_counts, ordinary_counts)
        ]
    return RandomnessModel(tuple(log_ratios))


def generate_training_samples(docs_df: DataFrame, max_docs: int = 300) -> DataFrame:
    """Generate synthetic training data for an unlabelled corpus from a hash sample of about `max_docs` texts.

    Negative samples join three consecutive short tokens in a common identifier style, so they reflect this corpus's
    vocabulary. Each is paired with a positive sample: the phrase's SHA-256 digest in a common key encoding.
    """
    texts_df = (
        docs_df.select("text")
        .filter(in_hash_sample(max_docs, docs_df.count(), "text"))
        .distinct()
    )
    trigram_pattern = r"[^\p{L}\p{N}]+".join(
        [
            rf"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{1,{_MIN_TOKEN_LENGTH - 1}}}(?!{_TOKEN_CHAR_PATTERN})"
        ]
        * 3
    )
    phrases_df = texts_df.select(
        F.explode(F.regexp_extract_all("text", F.lit(trigram_pattern), 0)).alias(
            "phrase"
        )
    )
    words = F.regexp_replace("phrase", f"[^{_TOKEN_CHAR_PATTERN[1:]}+", " ")
    digest = F.sha2("phrase", 256)
    parts_df = phrases_df.select(
        words.alias("words"),
        digest.alias("hex"),
        F.base64(F.unhex(digest)).alias("base64"),
    )

    def join_words(words: Column | str, separator: str) -> Column:
        return F.translate(words, " ", separator)

    digits = F.crc32("hex").cast("string")
    identifiers = [
        *(
            join_words(_ascii_lower("words"), separator)
            for separator in ("", "_", "-", "/")
        ),
        *(join_words(_capitalise_words("words"), separator) for separator in ("", "-")),
        join_words(_ascii_upper("words"), "_"),
        F.concat(join_words("words", "_"), F.right(digits, F.lit(2))),
        F.concat_ws("-", join_words("words", "/"), F.right(digits, F.lit(4)), digits),
    ]
    alphanumeric = F.translate("base64", "+/", "")
    keys = [
        "hex",
        _ascii_upper("hex"),
        "base64",
        F.translate("base64", "+/", "-_"),
        _ascii_upper(alphanumeric),
        _ascii_lower(alphanumeric),
    ]

    def choose_variant(variants: list) -> Column:
        return F.elt((F.crc32("words") % len(variants) + 1).cast("int"), *variants)

    pairs = F.stack(
        F.lit(2),
        choose_variant(identifiers),
        F.lit(False),
        F.left(choose_variant(keys), F.lit(24)),
        F.lit(True),
    )
    return parts_df.select(pairs.alias("sample", "is_random"))


def find_secrets(docs_df: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add or replace the `secrets` column, an array of (kind, start, end, secret_start) for each finding in `text`.

    Offsets are in code points, end exclusive. Findings are sorted by start, then by `KINDS` order. Findings of the same
    kind never overlap, but those of different kinds may. An assignment's span includes the key name, and its value
    begins at `secret_start`. A `random` finding is a token of at least 16 characters that the model classifies as
    random. Rows are scanned independently, and null or empty texts have no findings.
    """

    def to_output_struct(finding: Column) -> Column:
        return F.struct(
            *(
                finding[name].alias(name)
                for name in ("kind", "start", "end", "secret_start")
            )
        )

    return docs_df.withColumn(
        "secrets", F.transform(F.sort_array(_scan_all_kinds(model)), to_output_struct)
    )


def mask_secrets(
    docs_df: DataFrame, model: RandomnessModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each group of overlapping secrets in `text` with one placeholder, keeping the key name in assignments.

    All rows and columns are preserved. Null texts and texts without findings are unchanged.
    """

    def mask_findings(findings: Column) -> Column:
        spans = F.sort_array(
            F.transform(
                findings,
                lambda finding: F.struct(finding["secret_start"], finding["end"]),
            )
        )
        parts = F.struct(
            F.split(sanitize_text(), "").alias("characters"),
            spans["secret_start"].alias("starts"),
            _prefix_scan(spans["end"], F.greatest).alias("reaches"),
        )
        return F.when(F.size(findings) > 0, let(parts, build_masked_text)).otherwise(
            F.col("text")
        )

    def build_masked_text(parts: Column) -> Column:
        # Slice a character array, because slicing a string scans from its start every time.
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(parts["characters"], start + 1, end - start), ""
            )

        def build_segment(start: Column, idx: Column) -> Column:
            prev_end = F.coalesce(F.get(parts["reaches"], idx - 1), F.lit(0))
            return F.when(
                (start > prev_end) | (idx == 0),
                F.concat(slice_text(prev_end, start), F.lit(placeholder)),
            )

        suffix = slice_text(F.array_max(parts["reaches"]), F.size(parts["characters"]))
        return F.concat(
            F.array_join(F.transform(parts["starts"], build_segment), ""), suffix
        )

    return docs_df.withColumn("text", let(_scan_all_kinds(model), mask_findings))


def _ascii_lower(token: Column | str) -> Column:
    """Lowercase an ASCII token, avoiding the full Unicode tables that Spark's case functions build on each executor."""
    return F.translate(token, string.ascii_uppercase, string.ascii_lowercase)


def _ascii_upper(token: Column | str) -> Column:
    return F.translate(token, string.ascii_lowercase, string.ascii_uppercase)


def _capitalise_words(words: Column | str) -> Column:
    def capitalise(word: Column) -> Column:
        return F.concat(
            _ascii_upper(F.substring(word, 1, 1)),
            _ascii_lower(F.substr(word, F.lit(2))),
        )

    return F.array_join(F.transform(F.split(words, " "), capitalise), " ")


def _scan_all_kinds(model: RandomnessModel) -> Column:
    def get_assigned_value_length(match: Column) -> Column:
        return let(
            F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)),
            lambda length: F.when(length >= _MIN_ASSIGNED_VALUE_LENGTH, length),
        )

    rules = {
        "assign": (_ASSIGNMENT_PATTERN, get_assigned_value_length),
        "access": (_ACCESS_KEY_PATTERN, F.length),
        "hex": (_HEX_PATTERN, F.length),
        "random": (
            f"{_TOKEN_CHAR_PATTERN}{{{_MIN_TOKEN_LENGTH},}}",
            lambda token: F.when(model.is_random(token), F.length(token)),
        ),
    }
    return let(
        sanitize_text(),
        lambda text: F.concat(*(_findings(text, kind, *rules[kind]) for kind in KINDS)),
    )


def _get_transition_indices(token: Column) -> Column:
    """Return the index of each state transition in a token. Characters outside the alphabet reset to the start state."""
    states = F.transform(
        F.split(token, ""), lambda character: F.position(character, F.lit(_ALPHABET))
    )

    def encode_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, idx: F.coalesce(F.get(states, idx - 1), F.lit(0))
            * _NUM_STATES
            + state,
        )

    return F.when(token != "", let(states, encode_transitions))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers by stride doubling, since appending would be quadratic."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, idx: combine(x, F.coalesce(F.get(acc, idx - stride), F.lit(0))),
        )

    return let(
        values,
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        ),
    )


def _findings(
    text: Column, kind: str, pattern: str, get_secret_length: Callable[[Column], Column]
) -> Column:
    """Return a finding for each match of `pattern` that ends in a secret.

    `get_secret_length` returns the length of the secret in a match, or null if there is none. Spark has no function
    that returns all match offsets, so they are derived from the cumulative lengths of the matches and the gaps between
    them. This is only evaluated for the few texts that have a finding.
    """

    def locate_matches(matches: Column, lengths: Column) -> Column:
        def build_finding(end: Column, idx: Column) -> Column:
            start = end - F.length(matches[idx])
            return F.struct(
                start, F.lit(KINDS.index(kind)), end, F.lit(kind), end - lengths[idx]
            )

        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        findings = F.filter(
            F.transform(ends, build_finding).cast(_FINDINGS_SCHEMA),
            lambda finding: finding["secret_start"].isNotNull(),
        )
        return F.when(F.array_max(lengths) > 0, findings).otherwise(
            F.array().cast(_FINDINGS_SCHEMA)
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.transform(matches, get_secret_length),
            lambda lengths: locate_matches(matches, lengths),
        ),
    )
