"""Run checks independently so that one failure, even a missing table, does not stop the others."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from decimal import Decimal
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillroll.model.reporting import CHECK_RESULTS
from tillroll.session import run_in_parallel, create_local_dataframe
from tillroll.sources.warehouse import MissingTableError, Warehouse

PASS, FAIL = "PASS", "FAIL"

Metrics = Mapping[str, Decimal | Exception]


@dataclass(frozen=True)
class CheckResult:
    kind: str
    name: str
    status: str
    observed: Decimal | None
    expected: Decimal | None
    detail: str


@dataclass(frozen=True)
class MetricScan:
    """A DataFrame factory and the named SQL aggregates to compute from it in a single scan."""

    rows: Callable[[], DataFrame]
    aggregates: Mapping[str, str]


def collect_metrics(spark: SparkSession, scans: Sequence[MetricScan]) -> Metrics:
    """Run the scans in parallel. Null metrics become 0, and a failed scan's metrics hold its exception."""

    def run_scan(scan: MetricScan) -> Metrics:
        try:
            values = scan.rows().selectExpr(*scan.aggregates.values()).first()
        except (MissingTableError, PySparkException, Py4JJavaError) as error:
            return dict.fromkeys(scan.aggregates, error)
        return {
            name: Decimal(value or 0) for name, value in zip(scan.aggregates, values)
        }

    scan_results = run_in_parallel(spark, *(partial(run_scan, scan) for scan in scans))
    return {name: value for metrics in scan_results for name, value in metrics.items()}


def compare_metrics(
    metrics: Metrics, expectations: Mapping[str, tuple[str, str | int]]
) -> list[CheckResult]:
    """Check that named metrics equal other metrics or constants."""

    def check(name: str, metric: str, target: str | int) -> CheckResult:
        observed = metrics[metric]
        expected = metrics[target] if isinstance(target, str) else Decimal(target)
        for value in (observed, expected):
            if isinstance(value, Exception):
                return CheckResult(
                    "data", name, FAIL, None, None, f"could not be measured: {value}"
                )
        status = PASS if observed == expected else FAIL
        return CheckResult(
            "data",
            name,
            status,
            observed,
            expected,
            f"{metric} is {observed}, expected {expected}",
        )

    return [check(name, *operands) for name, operands in expectations.items()]


def build_object_check(
    kind: str, name: str, observed: object, passed: bool
) -> CheckResult:
    """Build the result of a check on an object or its metadata."""
    return CheckResult(
        kind,
        name,
        PASS if passed else FAIL,
        None,
        None,
        f"found: {observed or 'nothing'}",
    )


def record_checks(warehouse: Warehouse, checks: Iterable[CheckResult]) -> DataFrame:
    """Append all results to check_results and return the data check results."""
    run_number = warehouse.latest(CHECK_RESULTS).progress.get("validations", 0) + 1
    results = create_local_dataframe(
        warehouse.spark,
        ((run_number, *astuple(check)) for check in checks),
        CHECK_RESULTS.schema,
    )
    warehouse.append(
        CHECK_RESULTS, results.coalesce(1), progress={"validations": run_number}
    )
    return results.filter("kind = 'data'").select(
        "check_name", "status", "observed", "expected"
    )
