"""Constraint scans that report violations by position, column and rule, never by value.

Each scan returns rows ``(*context, column, rule, sqlstate)``. Row-level rules (NULL record,
type, NOT NULL, CHECK) are evaluated together in one pass; uniqueness and references need a
join, which adaptive execution splits at hot keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkframe.operators.skew import keyed_join

NOT_NULL = "23502"
CHECK = "23514"
UNIQUE = "23505"
FOREIGN_KEY = "23503"
INVALID_TEXT = "22P02"

VIOLATION_SCHEMA = "column string, rule string, sqlstate string"


def _violation(column: str | None, rule: str, sqlstate: str | None) -> Column:
    return F.struct(F.lit(column).cast("string").alias("column"), F.lit(rule).alias("rule"),
                    F.lit(sqlstate).cast("string").alias("sqlstate"))


def row_rule_violations(rows: DataFrame, context: Sequence[str],
                        rules: Sequence[tuple[Column, str | None, str, str | None]]) -> DataFrame:
    """One pass over ``rows`` evaluating ``(failed, column, rule, sqlstate)`` rules.

    ``failed`` must be true only for a violation: an unknown (NULL) result passes.
    """
    found = F.array_compact(F.array(*[
        F.when(failed.eqNullSafe(True), _violation(column, rule, state)) for failed, column, rule, state in rules]))
    return (rows.select(*context, F.explode(found).alias("_bf_v"))
            .select(*context, "_bf_v.column", "_bf_v.rule", "_bf_v.sqlstate"))


def not_null_rules(columns: Sequence[str]) -> list:
    return [(F.col(c).isNull(), c, "not_null", NOT_NULL) for c in columns]


def check_rules(checks: Mapping[str, Column]) -> list:
    """CHECK rules by column: the row fails only when the predicate is false."""
    return [(~pred, column, "check", CHECK) for column, pred in checks.items()]


def type_rules(valid: Mapping[str, tuple[Column, Column]]) -> list:
    """Type rules by column: ``(value, is_valid)``; NULL values pass."""
    return [(value.isNotNull() & ~valid_expr, column, "type", INVALID_TEXT)
            for column, (value, valid_expr) in valid.items()]


def repeat_violations(rows: DataFrame, context: Sequence[str], group: Sequence[str], key: Column,
                      column: str, order: str, existing: DataFrame | None = None) -> DataFrame:
    """UNIQUE: rows whose key equals an earlier row's in the group, or an existing key.

    Within the input each later occurrence is reported and the first is not; a key already
    present in ``existing`` (columns ``*group, _bf_key``) reports every occurrence. NULL keys
    never collide. The first position of every key comes from one partial aggregation, so a
    hot key costs no more than any other.
    """
    keyed = rows.select(*context, *[c for c in group if c not in context], key.alias("_bf_key")).where(
        F.col("_bf_key").isNotNull())
    claims = keyed.select(*group, "_bf_key", F.col(order).alias("_bf_first"))
    if existing is not None:
        # Of the stored keys, only those the input holds matter.
        asked = claims.select(*group, "_bf_key").distinct()
        existing = keyed_join(existing, asked, [*group, "_bf_key"], "left_semi")
        claims = claims.unionByName(existing.select(*group, "_bf_key", F.lit(0).cast("bigint").alias("_bf_first")))
    firsts = claims.groupBy(*group, "_bf_key").agg(F.min("_bf_first").alias("_bf_first"))
    hits = keyed_join(keyed, firsts, [*group, "_bf_key"], "inner")
    return hits.where(F.col(order) > F.col("_bf_first")).select(
        *context, F.lit(column).alias("column"), F.lit("unique").alias("rule"), F.lit(UNIQUE).alias("sqlstate"))


def reference_violations(rows: DataFrame, context: Sequence[str], column: str, parent: DataFrame,
                         parent_column: str) -> DataFrame:
    """FOREIGN KEY: non-NULL references absent from the parent; NULL references pass."""
    refs = rows.select(*context, F.col(column).alias("_bf_ref")).where(F.col("_bf_ref").isNotNull())
    parents = parent.select(F.col(parent_column).alias("_bf_ref")).where(F.col("_bf_ref").isNotNull()).distinct()
    missing = keyed_join(refs, parents, ["_bf_ref"], "left_anti")
    return missing.select(*context, F.lit(column).alias("column"), F.lit("foreign_key").alias("rule"),
                          F.lit(FOREIGN_KEY).alias("sqlstate"))


def mixed_id_violations(rows: DataFrame, group: Sequence[str], id_col: Column, position: str,
                        extra: Sequence[str] = ()) -> DataFrame:
    """Mixed identifiers: the first record whose id nullness differs from the first record's.

    The first record sets the policy (assigned or generated). Per group, the first position
    with a NULL id and the first with a non-NULL id are found by one partial aggregation; when
    both exist, the later of the two is the first record that breaks the policy.
    """
    carried = F.struct(F.col(position).alias("p"), *[F.col(c).alias(c) for c in extra])
    agg = rows.groupBy(*group).agg(
        F.min(F.when(id_col.isNull(), carried)).alias("_bf_gen"),
        F.min(F.when(id_col.isNotNull(), carried)).alias("_bf_asg"))
    hit = agg.where(F.col("_bf_gen").isNotNull() & F.col("_bf_asg").isNotNull()).select(
        *group, F.greatest("_bf_gen", "_bf_asg").alias("_bf_hit"))
    return hit.select(*group, F.col("_bf_hit.p").alias(position), *[F.col(f"_bf_hit.{c}").alias(c) for c in extra],
                      F.lit("id").alias("column"), F.lit("mixed_ids").alias("rule"),
                      F.lit(None).cast("string").alias("sqlstate"))
