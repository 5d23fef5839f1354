"""Find share codes at edit distance 1 using equi-joins on deletion signatures instead of pairwise comparison.

Two codes are one edit apart if deleting the same position from both makes them equal (a substitution), or if deleting
a character from one gives the other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.components import connected_components
from closebook.operators.tuning import join_group_aggregates
from closebook.session import staged

_KNOWN_IS_LONGER = 0
_KNOWN_IS_SHORTER = -1


def suggest_known_codes(unknown_codes: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Add each unknown code's `candidate_count` of known codes one edit away, and the smallest as `suggestion`.

    Known codes are pre-aggregated by signature before the join. A pair of codes shares at most one signature, so the
    counts sum exactly and a hot signature costs only one row.
    """
    known_signatures = (
        known_codes.select(
            "share_code",
            F.inline(_build_edit_signatures(_KNOWN_IS_LONGER, _KNOWN_IS_SHORTER)),
        )
        .groupBy("position", "rest")
        .agg(F.count("*").alias("candidates"), F.min("share_code").alias("least"))
    )
    # Skip long values, such as free text in the code column, because signature size is quadratic in length.
    is_near_in_length = (
        F.length("share_code")
        <= known_codes.agg(F.max(F.length("share_code")) + 1).scalar()
    )
    signatures = F.when(
        F.col("is_near_in_length"),
        _build_edit_signatures(_KNOWN_IS_SHORTER, _KNOWN_IS_LONGER),
    )
    return (
        unknown_codes.withColumn("is_near_in_length", is_near_in_length)
        .select(*unknown_codes.columns, F.inline_outer(signatures))
        .join(known_signatures, ["position", "rest"], "left")
        .groupBy(unknown_codes.columns)
        .agg(
            F.zeroifnull(F.sum("candidates")).alias("candidate_count"),
            F.min("least").alias("suggestion"),
        )
    )


def build_alias_groups(observed_codes: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Group observed and known codes into connected components linked by single edits, excluding isolated codes.

    Two known codes are never linked directly. Each `share_code` is returned with `is_known`, its group's smallest code
    as `group_code`, and `group_size`.
    """
    flagged_known = known_codes.select("share_code", F.lit(True).alias("is_known"))
    codes = flagged_known.unionByName(
        observed_codes.select("share_code", F.lit(False).alias("is_known"))
    )
    codes = staged(
        codes.groupBy("share_code").agg(F.max("is_known").alias("is_known")), "codes"
    )

    members = connected_components(_build_edit_edges(codes)).toDF(
        "share_code", "group_code"
    )
    group_sizes = members.groupBy("group_code").agg(F.count("*").alias("group_size"))
    grouped = join_group_aggregates(members, group_sizes, ["group_code"]).join(
        codes, "share_code"
    )
    return grouped.select("share_code", "is_known", "group_code", "group_size")


def _build_edit_edges(codes: DataFrame) -> DataFrame:
    """Build a sparse edge list with the same components as the full graph: at most two edges per code character."""
    deletions = codes.select("share_code", "is_known", F.inline(_generate_deletions()))

    # Codes that share a deletion are all one substitution apart, so linking each to one unknown member connects them.
    hubs = (
        deletions.filter(~F.col("is_known"))
        .groupBy("position", "rest")
        .agg(F.min("share_code").alias("other"))
    )
    substitution_edges = join_group_aggregates(deletions, hubs, ["position", "rest"])

    other_codes = codes.select(
        F.col("share_code").alias("other"), F.col("is_known").alias("other_is_known")
    )
    deletion_edges = deletions.join(other_codes, F.col("rest") == F.col("other"))
    deletion_edges = deletion_edges.filter(
        ~(F.col("is_known") & F.col("other_is_known"))
    )
    return substitution_edges.select("share_code", "other").unionByName(
        deletion_edges.select("share_code", "other")
    )


def _generate_deletions() -> Column:
    """Return each single-character deletion of `share_code` as a 1-based `position` and the `rest` of the code."""
    code = F.col("share_code")

    def delete_char_at(position: Column) -> Column:
        return _make_signature(position, F.overlay(code, F.lit(""), position, 1))

    positions = F.slice(F.sequence(F.lit(1), F.length(code)), 1, F.length(code))
    return F.transform(positions, delete_char_at)


def _build_edit_signatures(longer_tag: int, shorter_tag: int) -> Column:
    """Combine a code's positional deletions, distinct deletions (`longer_tag`) and the code itself (`shorter_tag`)."""
    deletions = _generate_deletions()
    tagged_deletions = F.transform(
        F.array_distinct(deletions["rest"]),
        lambda rest: _make_signature(F.lit(longer_tag), rest),
    )
    return F.concat(
        deletions,
        tagged_deletions,
        F.array(_make_signature(F.lit(shorter_tag), F.col("share_code"))),
    )


def _make_signature(position: Column, rest: Column) -> Column:
    return F.struct(position.alias("position"), rest.alias("rest"))
