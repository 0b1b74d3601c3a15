"""Daily pipeline that builds all three marts from the product file, till files and staging.

Steps exchange data only through persisted tables, and each is idempotent. ``DailyRun.execute`` runs
them all; an orchestrator can instead call it once per step, in ``STEPS`` order.
"""

import json
import logging
import time
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial, reduce
from itertools import chain, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.plans.bronze import ingest, load_products
from tillhouse.plans.gold import refresh_mart
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.marts import (
    CATEGORY_MARGIN,
    CATEGORY_SALES,
    MARTS,
    REGION_SALES,
    Mart,
)
from tillhouse.plans.run_lock import exclusive_run
from tillhouse.plans.silver import rebuild_enriched, update_silver
from tillhouse.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP, struct_of
from tillhouse.session import build_report_df, run_concurrently
from tillhouse.sources.extract import read_product_file
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import Table, Totals

log = logging.getLogger(__name__)

STAGES = (
    ("bronze_products", "bronze"),
    ("silver",),
    ("silver_enriched", REGION_SALES.name, CATEGORY_SALES.name),
    (CATEGORY_MARGIN.name,),
)
"""Steps, named after their output tables. Steps in the same stage run concurrently."""

STEPS = tuple(step for stage in STAGES for step in stage)

_METRICS_SCHEMA = struct_of(run_at=TIMESTAMP, step=TEXT, metric=TEXT, row_count=BIGINT)
_SUMMARY_SCHEMA = struct_of(table_name=TEXT, row_count=BIGINT, amount=DOUBLE)

# The number of rows that a step wrote or merged, and its metrics.
_StepResult = tuple[int, dict[str, int]]


class StepOrderError(RuntimeError):
    """Raised when a step is requested before its upstream steps have succeeded."""


@dataclass(frozen=True)
class StepReport:
    """The number of rows a step wrote or merged, and the duration of its successful attempt.

    ``metrics`` breaks down the rows processed, and ``totals`` covers the tables that the step wrote
    in full. Both are collected during the write.
    """

    step: str
    rows: int
    seconds: float
    attempts: int
    metrics: Mapping[str, int]
    totals: Mapping[str, Totals]


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run, identified by ``run_at``. Executing it again resumes incomplete steps."""

    lake: Lakehouse
    product_file: str
    csv_folder: str | None
    run_at: datetime
    retries: int = 2
    retry_delay_seconds: float = 180

    def execute(self, steps: Collection[str] = STEPS) -> list[StepReport]:
        """Run any incomplete ``steps`` and return a report for every requested step.

        After the final step, the metrics for all steps are appended to the ``run_metrics`` table.
        """
        reports = []
        with exclusive_run(self.lake):
            for stage in STAGES:
                selected_steps = [step for step in stage if step in steps]
                reports += run_concurrently(
                    self.lake.spark, self._run_step, selected_steps
                )
            if STEPS[-1] in steps:
                self._store_metrics()
        return reports

    @property
    def _name(self) -> str:
        return f"{self.run_at.astimezone(timezone.utc):%Y%m%dT%H%M%S%f}"

    @property
    def _finished(self) -> Folder:
        return Folder(self.lake.spark, f"{self.lake.root}/_runs/{self._name}")

    def _run_step(self, step: str) -> StepReport:
        state_folder = self._finished
        if state_folder.holds(f"{step}.json"):
            return StepReport(**json.loads(state_folder.read_text(f"{step}.json")))
        for upstream_step in chain(*takewhile(lambda stage: step not in stage, STAGES)):
            if not state_folder.holds(f"{upstream_step}.json"):
                raise StepOrderError(
                    f"{step} cannot start before {upstream_step} has succeeded"
                )

        report = self._attempt(step, self._jobs()[step])
        state_folder.create_text(f"{step}.json", json.dumps(asdict(report)))
        log.info("%s: %d rows in %.1f s", step, report.rows, report.seconds)
        return report

    def _attempt(self, step: str, job: Callable[[], _StepResult]) -> StepReport:
        table_names = [step, "silver_rejects"] if step == "silver" else [step]
        tables = {name: _tables(self.lake)[name] for name in table_names}
        attempts = 1
        while True:
            start_time = time.monotonic()
            for table in tables.values():
                table.totals = None
            try:
                row_count, metrics = job()
                totals = {
                    name: table.totals for name, table in tables.items() if table.totals
                }
                return StepReport(
                    step,
                    row_count,
                    time.monotonic() - start_time,
                    attempts,
                    metrics,
                    totals,
                )
            except Exception:
                if attempts > self.retries:
                    raise
                log.exception(
                    "%s failed on attempt %d and will be tried again", step, attempts
                )
            time.sleep(self.retry_delay_seconds)
            attempts += 1

    def _jobs(self) -> dict[str, Callable[[], _StepResult]]:
        return {
            "bronze_products": self._load_products,
            "bronze": self._ingest,
            "silver": self._merge,
            "silver_enriched": self._enrich,
            **{mart.name: partial(self._refresh, mart) for mart in MARTS},
        }

    def _load_products(self) -> _StepResult:
        products = read_product_file(self.lake.spark, self.product_file)
        row_count = load_products(self.lake.products, products, self.run_at)
        return row_count, {"products_loaded": row_count}

    def _ingest(self) -> _StepResult:
        metrics = asdict(
            ingest(self.lake, self.csv_folder, self.run_at, f"run-{self._name}")
        )
        return metrics.pop("rows_written"), metrics

    def _merge(self) -> _StepResult:
        report = update_silver(self.lake, self.run_at)
        return report.rows_merged, {
            "rows_read": report.rows_read,
            "null_key": report.rows_rejected,
            "superseded": report.rows_read - report.rows_rejected - report.rows_merged,
            "rows_merged": report.rows_merged,
        }

    def _enrich(self) -> _StepResult:
        outcome_counts = rebuild_enriched(self.lake)
        return sum(outcome_counts.values()), outcome_counts

    def _refresh(self, mart: Mart) -> _StepResult:
        return refresh_mart(self.lake, mart), {}

    def _store_metrics(self) -> None:
        reports = map(self._run_step, STEPS)
        rows = [
            (self.run_at, r.step, *metric)
            for r in reports
            for metric in r.metrics.items()
        ]
        self.lake.run_metrics.append(
            build_report_df(self.lake.spark, _METRICS_SCHEMA, rows), once=self._name
        )


def summarise_run(lake: Lakehouse, reports: Iterable[StepReport] = ()) -> DataFrame:
    """Return the row count and total amount of each table in the daily run, for reconciliation.

    If the latest run's ``reports`` are provided, tables that it wrote in full are not rescanned.
    """
    reported_totals = {
        name: totals for report in reports for name, totals in report.totals.items()
    }
    tables_to_scan = {
        name: table.read()
        for name, table in _tables(lake).items()
        if name not in reported_totals
    }
    scanned_totals = (
        df.select(lit(name), *Totals.of(df)) for name, df in tables_to_scan.items()
    )
    rows = [(name, *totals) for name, totals in reported_totals.items()]
    return reduce(
        DataFrame.union,
        scanned_totals,
        build_report_df(lake.spark, _SUMMARY_SCHEMA, rows),
    )


def _tables(lake: Lakehouse) -> dict[str, Table]:
    return {
        "bronze_products": lake.products,
        "bronze": lake.bronze,
        "silver_rejects": lake.silver_rejects,
        "silver": lake.silver,
        "silver_enriched": lake.enriched,
        **{mart.name: mart.table(lake) for mart in MARTS},
    }
