"""Data-quality gates: named checks that count violations and fail a job before it modifies a table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame

from fundwatch.operators.profiling import union_by_name
from fundwatch.operators.selection import alias_columns


class GateError(RuntimeError):
    """Raised when a quality gate fails. `failures` maps each failed check to its violation count."""

    def __init__(self, gate: str, failures: dict[str, int]):
        summary = ", ".join(f"{check}={count}" for check, count in failures.items())
        super().__init__(f"{gate} gate failed: {summary}")
        self.gate = gate
        self.failures = failures


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns, which are listed in `missing`."""

    def __init__(self, source: str, missing: list[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise `MissingColumnsError` if any required column is missing. Case-insensitive; reads only the schema."""
    existing_columns = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in existing_columns]
    if missing:
        raise MissingColumnsError(source, missing)


def count_violations(df: DataFrame, **violations: Column) -> DataFrame:
    """Return one (check, violations) row per named aggregate, all computed in a single pass."""
    return df.agg(*alias_columns(violations)).unpivot(
        [], list(violations), "check", "violations"
    )


def enforce(gate: str, *results: DataFrame) -> None:
    """Raise `GateError` if any check reports a violation."""
    enforce_counts(gate, dict(union_by_name(results).collect()))


def enforce_counts(gate: str, violations: dict[str, int]) -> None:
    """Raise `GateError` if any precomputed violation count is non-zero."""
    if failures := {check: count for check, count in violations.items() if count}:
        raise GateError(gate, failures)
