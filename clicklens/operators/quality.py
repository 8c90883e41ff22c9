"""Data checks: schemas, row validation with reasons, attribution rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.columns import CATEGORY_COLUMNS, EXPECTED_SCHEMAS

# Clicks stamped before 2000-01-01 00:00:00 UTC (this epoch second) come
# from a broken device clock.
EARLIEST_PLAUSIBLE_EPOCH = 946_684_800


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def broken_clock(ts: str = "click_time") -> Column:
    """True for a click stamped before 2000-01-01 00:00:00 UTC."""
    return F.unix_seconds(F.col(ts)) < F.lit(EARLIEST_PLAUSIBLE_EPOCH)


def first_reason(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, else null."""
    out = None
    for name, cond in rules:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def train_row_reason() -> Column:
    """Quarantine reason of a raw labelled click, or null for a clean row."""
    return first_reason([
        ("null_category", any_null(CATEGORY_COLUMNS)),
        ("label_not_binary", ~F.coalesce(F.col("is_attributed").isin(0, 1), F.lit(False))),
        ("broken_clock", broken_clock()),
    ])


def test_row_issue() -> Column:
    """First issue of a raw unlabelled click that would break featurization."""
    return first_reason([
        ("null_category", any_null(CATEGORY_COLUMNS)),
        ("broken_clock", broken_clock()),
    ])


ATTRIBUTION_RULES = ["positive_without_time", "negative_with_time",
                     "conversion_before_click", "label_not_binary",
                     "broken_clock", "null_category"]


def attribution_rule_counts(df: DataFrame) -> DataFrame:
    """Rows breaking each attribution rule; every rule present, even at 0.

    One aggregate computes all counts, then ``stack`` turns the row into one
    row per rule.
    """
    label = F.col("is_attributed")
    att = F.col("attributed_time")
    conds = {
        "positive_without_time": (label == 1) & att.isNull(),
        "negative_with_time": (label == 0) & att.isNotNull(),
        "conversion_before_click": att < F.col("click_time"),
        "label_not_binary": ~F.coalesce(label.isin(0, 1), F.lit(False)),
        "broken_clock": broken_clock(),
        "null_category": any_null(CATEGORY_COLUMNS),
    }
    wide = df.agg(*[F.count_if(F.coalesce(conds[r], F.lit(False))).alias(r)
                    for r in ATTRIBUTION_RULES])
    pairs = ", ".join(f"'{r}', `{r}`" for r in ATTRIBUTION_RULES)
    return wide.selectExpr(f"stack({len(ATTRIBUTION_RULES)}, {pairs}) AS (rule, n_rows)") \
        .select("rule", F.col("n_rows").cast("bigint"))


def schema_report(spark: SparkSession, found: dict[str, list[tuple[str, str]]],
                  expected: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Compare found and expected ``(column, type)`` lists per table.

    One row per table and column found or expected: ``expected_type`` is
    null for an unexpected column, ``found_type`` for a missing one, and
    ``ok`` is true when both are present and equal.  Names compare
    case-insensitively.
    """
    rows = []
    for table, exp_cols in expected.items():
        exp = {c.lower(): (c, t) for c, t in exp_cols}
        got = {c.lower(): (c, t) for c, t in found.get(table, [])}
        for key in list(exp) + [k for k in got if k not in exp]:
            e = exp.get(key)
            g = got.get(key)
            name = (e or g)[0]
            rows.append((table, name, e[1] if e else None, g[1] if g else None,
                         bool(e and g and e[1] == g[1])))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, "
              "found_type string, ok boolean")


def table_columns(df: DataFrame) -> list[tuple[str, str]]:
    """``(name, Spark SQL type name)`` of every column of ``df``."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


class SchemaMismatch(RuntimeError):
    """A raw table does not have the columns and types the jobs expect."""


def schema_problems(df: DataFrame, table: str) -> list[str]:
    """Columns of ``df`` that ``table`` should not have, lacks or has with another type."""
    found = {c.lower(): t for c, t in table_columns(df)}
    expected = {c.lower(): t for c, t in EXPECTED_SCHEMAS[table]}
    return [f"{table}.{c}: expected {expected.get(c)}, found {found.get(c)}"
            for c in {**expected, **found} if expected.get(c) != found.get(c)]


def require_table_schema(df: DataFrame, table: str) -> None:
    """Raise ``SchemaMismatch`` before a job reads a table of the wrong shape."""
    problems = schema_problems(df, table)
    if problems:
        raise SchemaMismatch("; ".join(problems))
