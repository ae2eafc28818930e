"""Declarative validation rules and three-way routing: clean, quarantined or unrouted.

Each rule is declared once as a code and a pass condition. SQL's three-valued logic applies:
a rule passes when its condition is TRUE, fails when it is FALSE and is unknown when it is
NULL. A row is clean when every rule is TRUE, quarantined when any rule is FALSE, and
unrouted otherwise (no failure, but at least one unknown rule), so the three outcomes
partition the input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLEAN = "clean"
QUARANTINED = "quarantined"
UNROUTED = "unrouted"

REASON_SEPARATOR = " | "


@dataclass(frozen=True)
class Rule:
    code: str
    passes: Column

    @property
    def short_code(self) -> str:
        return self.code.split(":", 1)[0]


class RuleSet:
    def __init__(self, rules: list[Rule]):
        self.rules = tuple(rules)

    @property
    def codes(self) -> list[str]:
        return [r.code for r in self.rules]

    def failed_codes(self) -> Column:
        """Codes of the rules that are FALSE, in declaration order."""
        failed = F.array_compact(F.array(*[F.when(~r.passes, F.lit(r.code)) for r in self.rules]))
        # Most rows pass, and collecting codes costs more than the rules do.
        return F.when(self.all_pass(), F.array().cast("array<string>")).otherwise(failed)

    def unknown_codes(self) -> Column:
        """Short codes of the rules that are NULL, in declaration order."""
        return F.array_compact(
            F.array(*[F.when(r.passes.isNull(), F.lit(r.short_code)) for r in self.rules])
        )

    def all_pass(self) -> Column:
        return reduce(lambda a, b: a & b, [F.coalesce(r.passes, F.lit(False)) for r in self.rules])

    def failure_flags(self) -> list[Column]:
        """One boolean per rule, TRUE exactly when the rule is FALSE."""
        return [F.coalesce(~r.passes, F.lit(False)) for r in self.rules]

    def route(self, df: DataFrame, failed: str = "failed_rules", outcome: str = "routing") -> DataFrame:
        """Add the failed codes and the routing outcome, evaluating every rule once per row."""
        with_failed = df.withColumn(failed, self.failed_codes())
        return with_failed.withColumn(
            outcome,
            F.when(F.size(failed) > 0, F.lit(QUARANTINED))
            .when(self.all_pass(), F.lit(CLEAN))
            .otherwise(F.lit(UNROUTED)),
        )

    @staticmethod
    def reason(failed: Column, separator: str = REASON_SEPARATOR) -> Column:
        return F.array_join(failed, separator)

    def failures_by(self, df: DataFrame, group: list[str]) -> DataFrame:
        """(group..., rule_code, failures, rows) for every rule failing at least once in a group.

        One aggregation computes all per-rule counts (with map-side partial aggregation), and
        the counts are then unpivoted, so the input is shuffled once whatever the number of rules.
        """
        counts = df.groupBy(*group).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(flag).alias(f"_f{i}") for i, flag in enumerate(self.failure_flags())],
        )
        stacked = counts.select(
            *group,
            "rows",
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(code).alias("rule_code"), F.col(f"_f{i}").alias("failures"))
                        for i, code in enumerate(self.codes)
                    ]
                )
            ).alias("_rule"),
        )
        return stacked.select(*group, "_rule.rule_code", "_rule.failures", "rows").where(
            F.col("failures") > 0
        )
