"""Filter rows by named rules and record exact drop counts without an extra scan."""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when, zeroifnull

from shopcensus.functions.logic import all_of, first_matching_label

_ROWS_IN = "rows_in"


class RowFilter:
    """Filters rows by rules, each named after its drop reason."""

    def keep(
        self, df: DataFrame, rules: Mapping[str, Column], weight: str = "1"
    ) -> DataFrame:
        """Return the rows that pass every rule. A null condition counts as a failure.

        For rows that represent several source rows, `weight` names the column with that count.
        """
        return df.filter(all_of(rules.values()))


UNAUDITED_FILTER = RowFilter()


class _ObservedMetrics(NamedTuple):
    """The aggregates (`totals`) that an `observation` collects while `rows` is computed."""

    rows: DataFrame
    totals: list[Column]
    observation: Observation

    def observed(self) -> dict[str, int]:
        # Spark reports a row without a schema for a step that it has optimised away.
        return self.observation.get if self.observation._jo.getRow().size() else {}

    def recounted(self) -> dict[str, int]:
        return self.rows.agg(*self.totals).first().asDict()


class AuditedFilter(RowFilter):
    """A row filter that counts the rows dropped by each rule while one stage is computed.

    The stage must not otherwise add or lose source rows between `keep` calls. Branches that
    process disjoint subsets of the rows must use the same rule names.
    """

    def __init__(self) -> None:
        self._steps: dict[tuple[str, ...], list[_ObservedMetrics]] = {}

    def keep(
        self, df: DataFrame, rules: Mapping[str, Column], weight: str = "1"
    ) -> DataFrame:
        def count_where(condition: Column) -> Column:
            return zeroifnull(F.sum(when(condition, expr(weight))))

        failed_rule = first_matching_label(
            {rule: ~passed.eqNullSafe(True) for rule, passed in rules.items()}
        )
        totals = [
            count_where(lit(True)).alias(_ROWS_IN),
            *(count_where(failed_rule == r).alias(r) for r in rules),
        ]
        metrics = _ObservedMetrics(df, totals, Observation())
        self._steps.setdefault(tuple(rules), []).append(metrics)
        return super().keep(df.observe(metrics.observation, *totals), rules)

    def account(self, rows_in: int | None = None, rows_kept: int | None = None) -> dict:
        """Return `rows_in` and the `dropped` count per rule. Call this after the stage has run.

        Each dropped row is attributed to the first rule that it fails. Spark counts a task twice
        if it reruns it after losing an executor, and not at all if it skips it. The counts are
        therefore reconciled between steps and against `rows_in` or `rows_kept`, whichever is
        given. On a mismatch, the rows are recounted.
        """
        for get_totals in (_ObservedMetrics.observed, _ObservedMetrics.recounted):
            input_counts, output_counts, dropped = [], [], {}
            for rules, step_metrics in self._steps.items():
                totals = sum(map(Counter, map(get_totals, step_metrics)), Counter())
                dropped |= {rule: totals[rule] for rule in rules}
                input_counts.append(totals[_ROWS_IN])
                output_counts.append(
                    totals[_ROWS_IN] - sum(totals[rule] for rule in rules)
                )
            matches_expected = rows_in in (None, input_counts[0]) and rows_kept in (
                None,
                output_counts[-1],
            )
            if (
                matches_expected
                and input_counts[0]
                and input_counts[1:] == output_counts[:-1]
            ):
                break
        return {_ROWS_IN: input_counts[0], "dropped": dropped}
