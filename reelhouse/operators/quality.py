"""Catalogue quality rules: counts, the four-rule table, the gate and row-level violations.

The rules:

* ``not_null``: the film id is present;
* ``unique``: a present id occurs on one row only (every row of a repeated id fails);
* ``matches_any``: a present status contains one of the allowed patterns
  (unanchored, case-sensitive regular expressions);
* ``between``: a present vote average is a number within the inclusive bounds
  (NaN fails).

All four are evaluated in one scan.  Uniqueness needs a count per id: that is a
hash aggregation with a map-side partial count, so a hot id is collapsed before
the shuffle.  Row-level results join those counts back on id; adaptive execution
broadcasts the repeated-id side when it is small at run time and splits a skewed
partition otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.catalogue import STATUS_PATTERNS, VOTE_RANGE

RULE_ORDER = ("not_null", "unique", "matches_any", "between")


class QualityGateError(AssertionError):
    """Raised when a quality rule is violated; carries the collected rule rows."""

    def __init__(self, rows):
        self.rows = rows
        failed = ", ".join(" ".join(f"{k}={v}" for k, v in r.items() if k != "success") for r in rows if not r["success"])
        super().__init__(f"quality rules failed: {failed}")


def status_violation(column: str = "status", patterns: Sequence[str] = STATUS_PATTERNS) -> Column:
    """True for a present value that matches none of the patterns."""
    matched = F.lit(False)
    for p in patterns:
        matched = matched | F.col(column).rlike(p)
    return F.col(column).isNotNull() & ~matched


def range_violation(column: str = "vote_average", bounds: tuple[float, float] = VOTE_RANGE) -> Column:
    """True for a present value that is NaN or outside the inclusive bounds."""
    c = F.col(column)
    return c.isNotNull() & (F.isnan(c) | (c < F.lit(bounds[0])) | (c > F.lit(bounds[1])))


def check_not_null(df: DataFrame, column: str = "id") -> DataFrame:
    """One row: checked_column, violations (rows where the column is NULL), success."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("violations")).select(
        F.lit(column).alias("checked_column"), "violations", (F.col("violations") == 0).alias("success")
    )


def check_unique(df: DataFrame, column: str = "id") -> DataFrame:
    """One row: violations (rows whose present value repeats), repeated_values, success."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"),
        F.count_if(F.col("n") > 1).alias("repeated_values"),
    ).select(
        F.lit(column).alias("checked_column"),
        "violations",
        "repeated_values",
        (F.col("violations") == 0).alias("success"),
    )


def check_matches_any(df: DataFrame, column: str = "status", patterns: Sequence[str] = STATUS_PATTERNS) -> DataFrame:
    """One row: violations (present values matching no pattern), success."""
    return df.agg(F.count_if(status_violation(column, patterns)).alias("violations")).select(
        F.lit(column).alias("checked_column"), "violations", (F.col("violations") == 0).alias("success")
    )


def check_between(df: DataFrame, column: str = "vote_average", bounds: tuple[float, float] = VOTE_RANGE) -> DataFrame:
    """One row: violations (present values NaN or out of bounds), success."""
    return df.agg(F.count_if(range_violation(column, bounds)).alias("violations")).select(
        F.lit(column).alias("checked_column"), "violations", (F.col("violations") == 0).alias("success")
    )


def rule_counts_per_id(
    df: DataFrame,
    id_col: str = "id",
    status_col: str = "status",
    vote_col: str = "vote_average",
    patterns: Sequence[str] = STATUS_PATTERNS,
    bounds: tuple[float, float] = VOTE_RANGE,
) -> DataFrame:
    """Per id value (NULL included): rows ``n``, status violations ``s``, vote violations ``v``."""
    return df.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(status_violation(status_col, patterns)).alias("s"),
        F.count_if(range_violation(vote_col, bounds)).alias("v"),
    )


def rule_totals(
    per_id: DataFrame, id_col: str = "id", status_col: str = "status", vote_col: str = "vote_average"
) -> DataFrame:
    """The four-row rule table from per-id counts (see :func:`rule_counts_per_id`)."""
    present = F.col(id_col).isNotNull()
    totals = per_id.agg(
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).cast("bigint").alias("not_null"),
        F.coalesce(F.sum(F.when(present & (F.col("n") > 1), F.col("n"))), F.lit(0)).cast("bigint").alias("unique"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("matches_any"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("between"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("checked_column"), F.col(rule).alias("violations"))
            for rule, col in zip(RULE_ORDER, (id_col, id_col, status_col, vote_col))
        ]
    )
    return totals.select(F.inline(rows)).withColumn("success", F.col("violations") == 0)


def rule_table(
    df: DataFrame,
    id_col: str = "id",
    status_col: str = "status",
    vote_col: str = "vote_average",
    patterns: Sequence[str] = STATUS_PATTERNS,
    bounds: tuple[float, float] = VOTE_RANGE,
) -> DataFrame:
    """The four rules in one pass: rule, checked_column, violations, success.

    Rows are grouped by id once (partial counts before the shuffle); the other
    rules ride along as per-id counts, so the table needs a single scan.
    """
    per_id = rule_counts_per_id(df, id_col, status_col, vote_col, patterns, bounds)
    return rule_totals(per_id, id_col, status_col, vote_col)


def enforce(rules: DataFrame) -> list:
    """Collect the (small) rule table and raise :class:`QualityGateError` if any rule failed."""
    rows = [r.asDict() for r in rules.collect()]
    if not all(r["success"] for r in rows):
        raise QualityGateError(rows)
    return rows


def flag_rules(
    df: DataFrame,
    id_col: str = "id",
    status_col: str = "status",
    vote_col: str = "vote_average",
    patterns: Sequence[str] = STATUS_PATTERNS,
    bounds: tuple[float, float] = VOTE_RANGE,
    out: str = "failed_rules",
) -> DataFrame:
    """Append ``failed_rules``: the names of the rules each row breaks, in rule order."""
    repeated = (
        df.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(F.col(id_col).alias("__repeated_id"))
    )
    joined = df.join(repeated, F.col(id_col) == F.col("__repeated_id"), "left")
    reasons = F.array(
        F.when(F.col(id_col).isNull(), F.lit("not_null")),
        F.when(F.col("__repeated_id").isNotNull(), F.lit("unique")),
        F.when(status_violation(status_col, patterns), F.lit("matches_any")),
        F.when(range_violation(vote_col, bounds), F.lit("between")),
    )
    return joined.withColumn(out, F.filter(reasons, lambda r: r.isNotNull())).drop("__repeated_id")


def rule_violations(df: DataFrame, **kwargs) -> DataFrame:
    """One row per (input row, rule it breaks): ``rule`` then the input columns."""
    flagged = flag_rules(df, **kwargs)
    return flagged.select(F.explode("failed_rules").alias("rule"), *[F.col(c) for c in df.columns])


def split_clean(df: DataFrame, **kwargs) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``failed_rules``); together exactly the input."""
    flagged = flag_rules(df, **kwargs)
    clean = flagged.where(F.size("failed_rules") == 0).select(*df.columns)
    quarantine = flagged.where(F.size("failed_rules") > 0)
    return clean, quarantine
