"""Check kinds and their evaluation.

Row-level checks of one table (not NULL, accepted values, expressions, scoped
expressions) are fused into a single aggregate, so a table is scanned once for
all of them. Only uniqueness and reference checks need a grouping or an
anti-join of their own. Each check reports the number of failures; a check
passes when it finds none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
EXPRESSION = "expression"
UNIQUE_COMBINATION = "unique_combination"
RELATIONSHIPS = "relationships"

REPORT_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("check_name", StringType()),
        StructField("column_name", StringType()),
        StructField("argument", StringType()),
        StructField("failures", LongType()),
    ]
)


@dataclass(frozen=True)
class Check:
    """One declared check of a model.

    column is a column name, or comma-joined names for a combination. arg is
    the expression text (e.g. '>= 0'), the accepted values, or the parent
    table and field ('state_dim.state_fips'). where restricts the rows checked.
    """

    model: str
    kind: str
    column: str
    arg: str | tuple[str, ...] | None = None
    where: str | None = None

    @property
    def argument(self) -> str | None:
        if self.arg is None:
            text = None
        elif isinstance(self.arg, tuple):
            text = ",".join(self.arg)
        else:
            text = self.arg
        if self.where:
            text = f"{text} where {self.where}"
        return text


def _sql_text(value: str | None) -> str:
    """A SQL string literal (or NULL) for text taken from the declarations."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return f"`{name}`"


def violation_sql(check: Check) -> str:
    """SQL that is true for a row breaking a row-level check; a NULL result passes."""
    c = _ident(check.column)
    if check.kind == NOT_NULL:
        bad = f"{c} IS NULL"
    elif check.kind == ACCEPTED_VALUES:
        values = ", ".join(_sql_text(v) for v in check.arg)
        bad = f"{c} IS NOT NULL AND {c} NOT IN ({values})"
    elif check.kind == EXPRESSION:
        bad = f"NOT ({c} {check.arg})"
    elif check.kind == RELATIONSHIPS:
        bad = f"{c} IS NOT NULL AND NOT {_ident(_present_col(check))}"
    else:
        raise ValueError(f"{check.kind} is not a row-level check")
    if check.where:
        bad = f"({check.where}) AND ({bad})"
    return f"coalesce({bad}, false)"


def violation(check: Check) -> Column:
    """Column form of violation_sql."""
    return F.expr(violation_sql(check))


def _key_sql(check: Check) -> str:
    """The checked key as text: one column, or all columns of a combination.

    A combination becomes a JSON object, so NULL parts group together.
    """
    cols = check.column.split(",")
    if check.kind == UNIQUE:
        return f"CAST({_ident(cols[0])} AS STRING)"
    return "to_json(named_struct(" + ", ".join(f"{_sql_text(c)}, {_ident(c)}" for c in cols) + "))"


ROW_LEVEL = (NOT_NULL, ACCEPTED_VALUES, EXPRESSION)
KEYED = (UNIQUE, UNIQUE_COMBINATION, RELATIONSHIPS)


def _entry_sql(i: int, check: Check) -> str:
    """What one row contributes to check i: NULL, or a (check, key) pair."""
    if check.kind in (UNIQUE, UNIQUE_COMBINATION):
        keep = "true" if check.kind == UNIQUE_COMBINATION else f"{_ident(check.column)} IS NOT NULL"
        if check.where:
            keep = f"{keep} AND coalesce({check.where}, false)"
        return f"CASE WHEN {keep} THEN named_struct('check', {i}, 'key', {_key_sql(check)}) END"
    return f"CASE WHEN {violation_sql(check)} THEN named_struct('check', {i}, 'key', CAST(NULL AS STRING)) END"


def _present_col(check: Check) -> str:
    return "_in_" + check.arg.replace(".", "_")


def parent_key_sets(checks: list[Check], parents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Distinct keys of every referenced parent, flagged present.

    Parents are dimensions: each key set is broadcast after one bounded count,
    so flagging a checked table is a map-side join that never shuffles it.
    """
    from gridgap.operators.conform import bounded_broadcast

    sets = {}
    for ref in sorted({c.arg for c in checks if c.kind == RELATIONSHIPS}):
        parent_name, field = ref.split(".")
        flag = "_in_" + ref.replace(".", "_")
        keys = parents[parent_name].select(F.col(field).alias(f"{flag}_key")).where(F.col(f"{flag}_key").isNotNull())
        sets[ref] = bounded_broadcast(keys.distinct().withColumn(flag, F.lit(True)))
    return sets


def _with_reference_flags(df: DataFrame, checks: list[Check], key_sets: dict[str, DataFrame]) -> DataFrame:
    for ref in sorted({c.arg for c in checks if c.kind == RELATIONSHIPS}):
        flag = "_in_" + ref.replace(".", "_")
        column = next(c.column for c in checks if c.kind == RELATIONSHIPS and c.arg == ref)
        keys = key_sets[ref]
        df = df.join(keys, df[column] == keys[f"{flag}_key"], "left").drop(f"{flag}_key")
        df = df.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return df


def run_checks(
    df: DataFrame,
    checks: list[Check],
    parents: dict[str, DataFrame] | None = None,
    key_sets: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Failure counts of every check of one model, one row per check, in one pass.

    Every row contributes a (check, key) pair per uniqueness check and a
    (check, NULL) pair per violated row-level or reference check. The pairs
    are counted with a partial aggregate, so the model is read and shuffled
    once for all of its checks and a hot key is combined map-side. The
    failures of all checks are then one single-row aggregate over that small
    result: violating rows for row-level and reference checks, repeated keys
    for uniqueness. The per-row logic is written as SQL text, so the whole
    plan is parsed once rather than assembled call by call.
    """
    spark = df.sparkSession
    if not checks:
        return spark.createDataFrame([], REPORT_SCHEMA)
    if key_sets is None:
        key_sets = parent_key_sets(checks, parents or {})
    flagged = _with_reference_flags(df, checks, key_sets)
    entries = ", ".join(_entry_sql(i, c) for i, c in enumerate(checks))
    counted = (
        flagged.selectExpr(f"explode(filter(array({entries}), e -> e IS NOT NULL)) AS e")
        .selectExpr("e.check AS check", "e.key AS key")
        .groupBy("check", "key")
        .count()
    )
    unique_ids = [str(i) for i, c in enumerate(checks) if c.kind in (UNIQUE, UNIQUE_COMBINATION)]
    failure = (
        f"CASE WHEN `check` IN ({', '.join(unique_ids)}) THEN IF(`count` > 1, 1, 0) ELSE `count` END"
        if unique_ids
        else "`count`"
    )
    totals = [
        f"CAST(coalesce(sum(CASE WHEN `check` = {i} THEN {failure} END), 0) AS BIGINT) AS c{i}" for i in range(len(checks))
    ]
    rows = ", ".join(
        "named_struct('model', {m}, 'check_name', {k}, 'column_name', {c}, 'argument', {a}, 'failures', c{i})".format(
            m=_sql_text(c.model), k=_sql_text(c.kind), c=_sql_text(c.column), a=_sql_text(c.argument), i=i
        )
        for i, c in enumerate(checks)
    )
    return counted.selectExpr(*totals).selectExpr(f"inline(array({rows}))")


def with_status(report: DataFrame) -> DataFrame:
    """Add 'pass' when a check found no failures, else 'fail'."""
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def check_models(models: dict[str, DataFrame], checks: list[Check], parents: dict[str, DataFrame]) -> DataFrame:
    """Run the declared checks of every given model and add pass/fail."""
    key_sets = parent_key_sets(checks, parents)
    reports = [run_checks(models[name], [c for c in checks if c.model == name], parents, key_sets) for name in models]
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    return with_status(report)


class ChecksFailed(Exception):
    """At least one declared check found violations."""

    def __init__(self, failed: list[tuple]):
        self.failed = failed
        super().__init__(f"{len(failed)} checks failed: " + "; ".join(f"{m}.{c}({col})" for m, c, col in failed[:10]))


def failed_checks(report: DataFrame) -> list[tuple]:
    """(model, check, column) of the failing checks; the report is a few hundred rows."""
    rows = report.where(F.col("failures") > 0).select("model", "check_name", "column_name").collect()
    return [tuple(r) for r in rows]
