"""Persisted directional changes and trend states, updated incrementally by scheduled runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tickscale.analytics.tracking import STATE_COLUMNS
from tickscale.detection.detectors import Tracker
from tickscale.detection.scan import scan
from tickscale.detection.trace import Selection, Trace
from tickscale.sources.feeds import SERIES_KEY_COLUMNS
from tickscale.sources.stored import KeyedTable, VersionedTable
from tickscale.sources.ticks import build_tick_timeline

_STATE_FIELDS = (*SERIES_KEY_COLUMNS, "direction", "prev_ext", "ext", "price")
_EVENT_FIELDS = (*SERIES_KEY_COLUMNS, "seq", "ts", "direction", "prev_ext", "is_seed")
_RUN_COLUMNS = f"instrument string, {STATE_COLUMNS}, is_seed boolean, kind string"


def _select_events_and_final_states(trace: Trace) -> Selection:
    return trace.and_final_states(trace.directional_changes())


class TrendArchive:
    """Stores tracker events and per-series state under one directory.

    A run first writes its events and final states together to `runs`, then upserts those states
    into `states`. Runs are idempotent: a retry performs only the steps that did not complete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._runs = VersionedTable(
            spark, f"{folder}/runs", StructType.fromDDL(_RUN_COLUMNS)
        )
        self._states = KeyedTable(
            spark, f"{folder}/states", SERIES_KEY_COLUMNS, rewrite_every=8
        )

    def restore(self, states: DataFrame) -> None:
        """Bootstrap from known states, such as the last published ones. No-op if states exist."""
        run_schema = StructType.fromDDL(_RUN_COLUMNS)
        self._states.upsert(
            states.to(StructType([run_schema[name] for name in _STATE_FIELDS])), 0
        )

    def update(self, ticks: DataFrame, scales: Sequence[float], run: int) -> None:
        """Apply new ticks to every series. Run numbers start at 1 and must increase."""
        committed_runs = self._runs.numbers()
        if committed_runs:
            self._merge_states(committed_runs[-1])
        if run in committed_runs:
            return
        if run <= max(committed_runs, default=0):
            raise ValueError(
                f"run {run} cannot follow run {max(committed_runs, default=0)}"
            )

        saved_states = self.states() if self._states.exists() else None
        timeline = build_tick_timeline(ticks).select("ts", "price")
        columns = f"{STATE_COLUMNS}, is_seed boolean, is_final boolean"
        rows = scan(
            timeline,
            Tracker(),
            scales,
            _select_events_and_final_states,
            columns,
            saved=saved_states,
        )
        kind = expr("if(is_final, 'state', 'event')")
        self._runs.write(run, rows.withColumn("kind", kind).drop("is_final"), "kind")
        self._merge_states(run)

    def events(self) -> DataFrame:
        """Return all stored directional changes, each with the `run` that wrote it."""
        events = self._runs.read(*self._runs.numbers()).where("kind = 'event'")
        return events.selectExpr(*_EVENT_FIELDS, "int(version) AS run")

    def states(self) -> DataFrame:
        """Return the state of every series as of the latest run."""
        return self._states.read()

    def _merge_states(self, run: int) -> None:
        self._states.upsert(
            self._runs.read(run).where("kind = 'state'").select(*_STATE_FIELDS), run
        )
