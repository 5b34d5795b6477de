"""Run context shared by pipeline steps: directories, run timestamp, tables and run log."""

import json
import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import Context, copy_context
from copy import copy
from datetime import UTC, datetime
from functools import wraps
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundwatch.schemas import TableSpec
from fundwatch.settings import DEFAULT_SCORING, Scoring
from fundwatch.sources.buckets import get_table_class
from fundwatch.sources.filesystem import FileSystem
from fundwatch.sources.inputs import Inputs
from fundwatch.sources.lineage import with_lineage
from fundwatch.sources.scratch import new_scratch_path
from fundwatch.sources.tables import Table
from fundwatch.sources.text_files import write_handoff

logger = logging.getLogger("fundwatch")


class Run:
    """A single pipeline run over an input directory and an output directory.

    Tables are stored in `<output>/<table>`. The run's log, reports and hand-off files go to `<output>/runs/<id>`.
    If no output directory is given, a new one is created under the shared checkpoint directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        run_time: datetime | None = None,
        scoring: Scoring = DEFAULT_SCORING,
    ):
        start_time = datetime.now(UTC)
        self.spark = spark
        self.inputs = Inputs(spark, input_dir)
        self.output = (
            str(output_dir).rstrip("/")
            if output_dir
            else new_scratch_path(spark, "output")
        )
        self.time = run_time or start_time
        self.scoring = scoring
        self.id = f"{start_time:%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
        self.figures: dict[str, Any] = {}
        self.shared: dict[Callable, Any] = {}
        self.locks: dict[Callable, Lock] = {}
        self._files = FileSystem(spark, self.output)
        self._step_before: Future | None = None

    def following(self, previous_step: Future | None) -> "Run":
        """Return a view of this run for a step that starts while the previous step is still running.

        The step can compute and write data, but publishing and logging block until `previous_step` succeeds.
        """
        view = copy(self)
        view.figures, view._step_before = {}, previous_step
        return view

    def continue_unfinished(self, last_step: str) -> None:
        """Resume the output directory's latest run if it used the same input and did not complete `last_step`."""
        latest_run_ids = self._files.names(f"{self.output}/runs")[-1:]
        entries = self.log(*latest_run_ids) if latest_run_ids else []
        if (
            entries
            and entries[0]["input"] == self.inputs.folder
            and last_step not in _get_completed_steps(entries)
        ):
            self.id, self.time = latest_run_ids[0], datetime.fromisoformat(
                entries[0]["run_time"]
            )

    def table(self, spec: TableSpec) -> Table:
        """Return an output table. Until its first write, it is seeded with the rows stored in the input directory."""
        return get_table_class(spec)(
            self.spark,
            f"{self.output}/{spec.name}",
            spec,
            seed=lambda: self.inputs.starting_state(spec),
            before_publishing=self._await_turn,
        )

    def written(self, spec: TableSpec) -> Table | None:
        """Return the persisted table from the output directory, falling back to the input directory, or None."""
        table = self.table(spec)
        return table if table.exists else self.inputs.written(spec)

    def rows(self, spec: TableSpec) -> DataFrame:
        """Read a table without its audit columns. Tables ingested from files include each row's latest source file."""
        df = self.table(spec).read().drop("source", "updated_at")
        return with_lineage(df, spec, self.table(spec.lineage)) if spec.origin else df

    def stamped(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Add the audit columns: the run time and, if the table defines one, its source tag."""
        source = {"source": lit(spec.source)} if spec.source else {}
        return df.withColumns({**source, "updated_at": lit(self.time)})

    def publish(self, name: str, df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Overwrite a derived table using the schema and rows of `df`, and return the persisted rows."""
        spec = TableSpec(name, dict(df.dtypes), tuple(key))
        self.table(spec).replace(self.stamped(df, spec))
        return self.rows(spec)

    def path(self, name: str) -> str:
        """Return the path of a file in this run's directory."""
        return f"{self.output}/runs/{self.id}/{name}"

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a large report to the run directory, log its path, and return the persisted rows."""
        report_dir = self.path(f"{name}-{uuid4().hex[:8]}")
        df.write.parquet(report_dir)
        self.report(**{name: report_dir})
        return self.spark.read.schema(df.schema).parquet(report_dir)

    def hand_on(self, name: str, df: DataFrame, delivery: str | None = None) -> str:
        """Export `df` as hand-off CSV under the run directory, then log and return its path."""
        handoff_dir = self.path(f"{name}-{uuid4().hex[:8]}")
        write_handoff(df, handoff_dir, delivery)
        self.report(**{f"{name}_csv": handoff_dir})
        return handoff_dir

    def report(self, *summaries: DataFrame, **figures: Any) -> None:
        """Add metrics, and the columns of single-row summaries, to the current step's log entry."""
        for summary in concurrently(
            self.spark, *[summary.first for summary in summaries]
        ):
            self.figures.update(summary.asDict())
        self.figures.update(figures)

    def log(self, run_id: str | None = None) -> list[dict]:
        """Read the log entries of `run_id` (this run by default), oldest first."""
        log_dir = f"{self.output}/runs/{run_id or self.id}/log"
        file_names = [
            name for name in self._files.names(log_dir) if name.endswith(".json")
        ]
        return [
            json.loads(self._files.read_text(f"{log_dir}/{name}"))
            for name in file_names
        ]

    def finished_steps(self) -> set[str]:
        """Return the steps this run has completed, according to its persisted log."""
        return _get_completed_steps(self.log())

    def record(self, step_name: str, outcome: str, seconds: float) -> None:
        """Write a step's log entry, including the metrics reported since the previous entry."""
        self._await_turn()
        metrics, self.figures = self.figures, {}
        entry = {
            "step": step_name,
            "outcome": outcome,
            "seconds": round(seconds, 3),
            "run_time": self.time.isoformat(),
            "input": self.inputs.folder,
            "figures": metrics,
        }
        entry_json = json.dumps(entry, default=str, ensure_ascii=False)
        logger.info("%s", entry_json)
        self._files.create_text(
            self.path(f"log/{time.time_ns()}-{step_name}.json"), entry_json
        )

    def _await_turn(self) -> None:
        """Wait for the previous step and re-raise its exception if it failed."""
        if self._step_before:
            self._step_before.result()


def step(name: str) -> Callable:
    """Decorate a function that takes a `Run` to log its outcome, duration and reported metrics under `name`."""

    def decorator(func: Callable) -> Callable:
        @wraps(func)
        def wrapper(run: Run, *args: Any, **kwargs: Any) -> Any:
            start_time = time.monotonic()
            try:
                result = func(run, *args, **kwargs)
            except Exception as error:
                run.report(error=str(error))
                run.record(name, "failed", time.monotonic() - start_time)
                raise
            run.record(name, "done", time.monotonic() - start_time)
            return result

        wrapper.step_name = name
        return wrapper

    return decorator


def once_per_run(compute: Callable[[Run], Any]) -> Callable[[Run], Any]:
    """Memoize a result across a run's steps and threads. A restarted run recomputes it from the inputs."""

    @wraps(compute)
    def wrapper(run: Run) -> Any:
        with run.locks.setdefault(compute, Lock()):
            if compute not in run.shared:
                # Use a fresh context: data staged for the whole run must outlive the first caller's scratch scope.
                run.shared[compute] = Context().run(compute, run)
        return run.shared[compute]

    return wrapper


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _get_completed_steps(entries: list[dict]) -> set[str]:
    return {entry["step"] for entry in entries if entry["outcome"] == "done"}
