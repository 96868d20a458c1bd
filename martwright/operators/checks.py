"""Declarative data-quality checks. Each check returns its violations and passes if there are none.

Null values fail `NotNull` and pass every other check.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from itertools import chain
from operator import or_
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    shiftrightunsigned,
    stack,
    struct,
    when,
    xxhash64,
)

from martwright.errors import ChecksFailedError
from martwright.functions.money import MONEY_TOTAL
from martwright.operators.dedupe import find_duplicate_keys
from martwright.operators.joins import anti_join
from martwright.operators.sieve import BloomFilter
from martwright.runtime.frames import union_all
from martwright.runtime.sizes import is_large, task_count

# IDs longer than this many bytes are compared by a short digest first, and in full only if the digest is duplicated.
MAX_SHORT_ID_LENGTH = 20
DIGEST_BITS = 40


class TableProvider(Protocol):
    """Any object that maps a model name to a DataFrame, such as a dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class CountSpec(NamedTuple):
    """A check expressed as value counts, so that all such checks can share one scan per model and one shuffle.

    Each non-null `value` is counted in each of `models`, and `failures` maps those counts to the value's
    failure count. Checks with the same `topic` count the same values. If `identifying` is set, values are
    expected to be mostly unique, and a value that occurs once contributes no failures.
    """

    topic: str
    value: Column
    models: tuple[str, ...]
    failures: Callable[..., Column]
    identifying: bool = False


@dataclass(frozen=True)
class Check(ABC):
    """A data-quality check on `model`. `column` is None for a table-level check."""

    name: ClassVar[str]
    model: str
    column: str | None

    @abstractmethod
    def violations(self, tables: TableProvider) -> DataFrame:
        """Return the violations of this check."""

    def failures(self) -> Column:
        """Return the aggregate over `violations` that is reported as the failure count."""
        return count("*")

    def tally(self, tables: TableProvider) -> CountSpec | None:
        """Return an equivalent `CountSpec`, or None if the check cannot be expressed as value counts."""
        return None

    def labels(self) -> list[Column]:
        return [
            lit(self.model).alias("model"),
            lit(self.column).cast("string").alias("column_name"),
        ]

    def enforce(self, tables: TableProvider) -> None:
        """Raise `ChecksFailedError` with an example violation if the check fails."""
        example = self.violations(tables).first()
        if example is not None:
            raise ChecksFailedError(f"{self} fails, for example on {example.asDict()}")


class RowCheck(Check):
    """A check evaluated on each row independently, so that multiple checks can share one scan."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""

    def violations(self, tables: TableProvider) -> DataFrame:
        return tables[self.model].filter(self.fails())

    def tally(self, tables: TableProvider) -> CountSpec:
        return CountSpec(
            repr(self), when(self.fails(), ""), (self.model,), lambda n_rows: n_rows
        )


class NotNull(RowCheck):
    name = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Values must be strictly greater than `above`."""

    name = "accepted_range"
    above: int

    def fails(self) -> Column:
        return col(self.column) <= self.above


@dataclass(frozen=True)
class Between(RowCheck):
    """Values must be between `low` and `high`, inclusive."""

    name = "between"
    low: int
    high: int

    def fails(self) -> Column:
        return ~col(self.column).between(self.low, self.high)


class Unique(Check):
    """Values must be unique. Reports each duplicate `id_value` with its `occurrences`."""

    name = "unique"

    def violations(self, tables: TableProvider) -> DataFrame:
        return find_duplicate_keys(
            tables[self.model].select(col(self.column).alias("id_value")), ["id_value"]
        )

    def tally(self, tables: TableProvider) -> CountSpec:
        return CountSpec(
            self.column,
            col(self.column),
            (self.model,),
            lambda n_rows: when(n_rows > 1, 1),
            True,
        )


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Values must be in `values`. Reports each `bad_value` with its `occurrences`."""

    name = "accepted_values"
    values: tuple[str, ...]

    def violations(self, tables: TableProvider) -> DataFrame:
        invalid_rows = tables[self.model].filter(~col(self.column).isin(*self.values))
        return invalid_rows.groupBy(col(self.column).alias("bad_value")).agg(
            count("*").alias("occurrences")
        )

    def tally(self, tables: TableProvider) -> CountSpec:
        invalid_value = when(~col(self.column).isin(*self.values), col(self.column))
        return CountSpec(
            repr(self), invalid_value, (self.model,), lambda n_rows: lit(1)
        )


@dataclass(frozen=True)
class Relationships(Check):
    """Values must exist in the same-named column of `parent`. Reports each `missing_id` with its `child_rows`."""

    name = "relationships"
    parent: str

    def violations(self, tables: TableProvider) -> DataFrame:
        # Partial aggregation reduces both sides to one row per ID before the shuffle, so hot keys cause no skew.
        # Spark would push an anti join below the aggregate, and then shuffle and sort every child row.
        children, parents = (
            tables[model].select(
                col(self.column).alias("missing_id"), lit(is_child).alias("is_child")
            )
            for model, is_child in ((self.model, True), (self.parent, False))
        )
        children = children.filter(col("missing_id").isNotNull())
        if children.dtypes == parents.dtypes:
            ids = children.unionByName(parents)
        else:
            # A union of IDs with different types would change the result type.
            ids = anti_join(children, parents, "missing_id")
        counts = ids.groupBy("missing_id").agg(
            count("*").alias("child_rows"), bool_and("is_child").alias("alone")
        )
        return counts.filter("alone").drop("alone")

    def failures(self) -> Column:
        return coalesce(F.sum("child_rows"), lit(0))

    def tally(self, tables: TableProvider) -> CountSpec | None:
        models = self.model, self.parent
        # Values are counted as strings, and equal numbers of different types may cast to different strings.
        if len({tables[model].schema[self.column].dataType for model in models}) > 1:
            return None
        return CountSpec(
            self.column,
            col(self.column),
            models,
            lambda n_rows, n_parents: when(n_parents == 0, n_rows),
        )


@dataclass(frozen=True)
class OneCurrentVersion(Check):
    """Each `key` of an SCD Type 2 model must have at most one current row. Deleted keys have none."""

    name = "one_current_version"
    key: str

    def violations(self, tables: TableProvider) -> DataFrame:
        current_rows = tables[self.model].filter("is_current")
        return find_duplicate_keys(current_rows, [self.key]).withColumnRenamed(
            "occurrences", "current_row_count"
        )


@dataclass(frozen=True)
class RowCountsMatch(Check):
    """The model must have the same row count as `source`."""

    name = "reconcile_row_count"
    source: str

    def violations(self, tables: TableProvider) -> DataFrame:
        combined = _union_for_comparison(
            tables[self.source], tables[self.model], lit(1)
        )
        counts = combined.agg(
            count("raw").alias("raw_rows"), count("fact").alias("fact_rows")
        )
        return counts.filter(col("raw_rows") != col("fact_rows"))


@dataclass(frozen=True)
class RevenueMatches(Check):
    """The sum of `amount` must match `source` within `tolerance`. Passes if either side has no values."""

    name = "reconcile_revenue"
    source: str
    amount: str
    tolerance: Decimal

    def violations(self, tables: TableProvider) -> DataFrame:
        combined = _union_for_comparison(
            tables[self.source], tables[self.model], col(self.amount)
        )
        totals = combined.agg(
            *(
                F.sum(side).cast(MONEY_TOTAL).alias(f"{side}_revenue")
                for side in combined.columns
            )
        )
        return totals.filter(
            F.abs(col("raw_revenue") - col("fact_revenue")) > self.tolerance
        )


def count_failures(checks: Sequence[Check], tables: TableProvider) -> DataFrame:
    """Evaluate the checks in one job and return one result row per check.

    Column checks share one scan of each model. Large models need additional scans for their ID columns.
    """
    tables = _TableCache(tables)
    check_specs = [(check, check.tally(tables)) for check in checks]
    results = [
        check.violations(tables).agg(
            array(_result_struct(check, check.failures())).alias("results")
        )
        for check, spec in check_specs
        if spec is None
    ]
    if count_checks := [
        (check, spec) for check, spec in check_specs if spec is not None
    ]:
        results.append(_evaluate_count_checks(count_checks, tables))
    return (
        union_all(results)
        .select(inline("results"))
        .withColumn("passed", col("failures") == 0)
    )


class _TableCache(dict):
    """Loads each table once, so that all checks read the same snapshot."""

    def __init__(self, tables: TableProvider):
        self._tables = tables

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._tables[name])


def _result_struct(check: Check, failures: Column) -> Column:
    return struct(
        *check.labels(), lit(check.name).alias("check_name"), failures.alias("failures")
    )


def _evaluate_count_checks(
    check_specs: Sequence[tuple[Check, CountSpec]], tables: TableProvider
) -> DataFrame:
    value_exprs = {
        (spec.topic, model): spec.value
        for _, spec in check_specs
        for model in spec.models
    }
    id_sources = {
        (spec.topic, model)
        for _, spec in check_specs
        for model in spec.models
        if spec.identifying
    }
    # A value needs one count column per model in its own topic only.
    models_by_topic = {
        topic: [model for other, model in value_exprs if other == topic]
        for topic, _ in value_exprs
    }
    topics = list(models_by_topic)
    count_cols = [
        f"rows_{slot}" for slot in range(max(map(len, models_by_topic.values())))
    ]

    def unpivot_values(sources: set[tuple[str, str]]) -> DataFrame:
        entries_by_model = defaultdict(list)
        for topic, model in sorted(sources):
            indices = lit(topics.index(topic)), lit(models_by_topic[topic].index(model))
            entries_by_model[model].append(
                (*indices, value_exprs[topic, model].cast("string"))
            )
        unpivoted = union_all(
            tables[model].select(
                stack(lit(len(entries)), *chain(*entries)).alias(
                    "topic", "slot", "value"
                )
            )
            for model, entries in entries_by_model.items()
        )
        indicators = (
            (col("slot") == slot).cast("bigint").alias(name)
            for slot, name in enumerate(count_cols)
        )
        return unpivoted.dropna(subset="value").select("topic", "value", *indicators)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "value").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    def sum_failures(spec: CountSpec) -> Column:
        failures = spec.failures(
            *(
                col(count_cols[models_by_topic[spec.topic].index(model)])
                for model in spec.models
            )
        )
        return coalesce(
            F.sum(when(col("topic") == topics.index(spec.topic), failures)), lit(0)
        )

    values = unpivot_values(set(value_exprs))
    if id_sources and is_large(values):
        # Partial aggregation would hold all IDs in memory without reducing the shuffle. IDs also compress so
        # well that adaptive query execution would give each task millions, so set the partition count explicitly.
        other_sources = value_exprs.keys() - id_sources
        full_count_topics = {
            spec.topic for _, spec in check_specs if not spec.identifying
        }
        unique_only = {
            (topic, model)
            for topic, model in id_sources
            if topic not in full_count_topics
        }
        num_partitions = task_count(
            union_all(
                unpivot_values(group) for group in (id_sources, other_sources) if group
            )
        )
        branches = (
            (unique_only, _prune_long_singletons),
            (id_sources - unique_only, lambda df: df),
            (other_sources, sum_counts),
        )
        values = union_all(
            reducer(unpivot_values(group)) for group, reducer in branches if group
        ).repartition(num_partitions, "topic", "value")
    return sum_counts(values).agg(
        array(
            *(_result_struct(check, sum_failures(spec)) for check, spec in check_specs)
        ).alias("results")
    )


def _prune_long_singletons(sightings: DataFrame) -> DataFrame:
    """Drop most long values that occur only once, keeping every occurrence of a duplicate value."""
    is_long = octet_length("value") > MAX_SHORT_ID_LENGTH
    digest = shiftrightunsigned(xxhash64("topic", "value"), 64 - DIGEST_BITS)
    long_values = sightings.filter(is_long).withColumn("digest", digest)
    digests = long_values.select("digest").repartition(
        task_count(long_values), "digest"
    )
    candidates = BloomFilter(
        find_duplicate_keys(digests, ["digest"], nulls_match=True), "digest"
    ).passed(long_values)
    return sightings.filter(~is_long).unionByName(candidates.drop("digest"))


def list_violations(checks: Sequence[Check], tables: TableProvider) -> DataFrame:
    """Union the violations of checks of the same type, labelled with their model and column."""
    return union_all(
        check.violations(tables).select(*check.labels(), "*") for check in checks
    )


def list_failing_rows(
    checks: Sequence[RowCheck], tables: TableProvider
) -> dict[str, DataFrame]:
    """Return each model's failing rows in one scan, with one labelled copy of a row per check it fails."""
    results = {}
    for model, model_checks in _group_row_checks_by_model(checks).items():
        failure_labels = [
            when(check.fails(), struct(*check.labels())) for check in model_checks
        ]
        failing_rows = tables[model].filter(
            reduce(or_, (check.fails() for check in model_checks))
        )
        results[model] = failing_rows.select(
            inline(array_compact(array(*failure_labels))), "*"
        )
    return results


def _group_row_checks_by_model(checks: Sequence[Check]) -> dict[str, list[RowCheck]]:
    by_model = defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            by_model[check.model].append(check)
    return by_model


def _union_for_comparison(raw: DataFrame, fact: DataFrame, value: Column) -> DataFrame:
    """Union two tables so that a single aggregation can total `value` for each without a join."""
    return raw.select(value.alias("raw")).unionByName(
        fact.select(value.alias("fact")), allowMissingColumns=True
    )
