"""Named data-quality rules ("expectations") on DataFrames and streams.

A rule is a boolean predicate with a name, the stage it guards and an action:
``drop`` removes failing rows, ``keep`` only counts them. A row passes only
when the predicate is TRUE; NULL counts as a failure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

DROP = "drop"
KEEP = "keep"


@dataclass(frozen=True)
class Rule:
    name: str
    stage: str
    predicate: Column
    action: str = DROP

    def passes(self) -> Column:
        return F.coalesce(self.predicate, F.lit(False))

    def fails(self) -> Column:
        return ~self.passes()


def all_not_null(*cols: str) -> Column:
    """TRUE when every named column is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def enforce(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the drop rules as plain filters so Catalyst can push them down.

    A filter on the bare predicate keeps only TRUE rows, the same rows as
    ``coalesce(p, false)``, but stays visible to predicate pushdown.
    """
    for rule in rules:
        if rule.action == DROP:
            df = df.filter(rule.predicate)
    return df


def observe_violations(df: DataFrame, rules: Sequence[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Count each rule's failures as the rows flow past, without an extra pass.

    Returns the DataFrame with an attached observation; its ``get`` holds
    ``{rule_name: violations}`` once an action has run. Works on streams too,
    where the counts appear in the query progress' ``observedMetrics``.
    """
    observation = Observation(name)
    metrics = [F.count_if(r.fails()).alias(r.name) for r in rules]
    # A stream reports by name, as it makes one set of counts per micro-batch.
    return df.observe(name if df.isStreaming else observation, *metrics), observation


def enforce_observed(df: DataFrame, rules: Sequence[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Count failures of every rule, then drop the rows failing drop rules."""
    observed, observation = observe_violations(df, rules, name)
    return enforce(observed, rules), observation


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One aggregate pass: how many rows of ``df`` fail each rule."""
    counts = df.agg(*[F.count_if(r.fails()).alias(r.name) for r in rules])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(r.name).alias("rule"),
                        F.lit(r.stage).alias("stage"),
                        F.lit(r.action).alias("action"),
                        F.col(r.name).cast("bigint").alias("violations"),
                    )
                    for r in rules
                ]
            )
        )
    )


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule a row fails, in order, or NULL when it passes all."""
    expr = F.lit(None).cast("string")
    for rule in reversed(list(rules)):
        expr = F.when(rule.fails(), F.lit(rule.name)).otherwise(expr)
    return expr
