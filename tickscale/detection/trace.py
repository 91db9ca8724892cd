"""A detector's state transitions over one chunk of ticks, and common reports built from them.

A trace stores one row per state change rather than one per tick. Its rows are grouped into
lanes, one per scale, and each lane starts with a head row that holds the entry state.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class Selection:
    """Rows of a trace, each paired with a tick. Columns are materialized lazily."""

    trace: Trace
    rows: np.ndarray
    at: np.ndarray
    added: Arrays = field(default_factory=dict)

    def with_columns(self, **columns: np.ndarray) -> Selection:
        """Add columns that hold one value per selected row."""
        return replace(self, added=self.added | columns)

    def __getitem__(self, name: str) -> np.ndarray:
        if name in self.added:
            return self.added[name]
        if name in self.trace.ticks:
            return self.trace.ticks[name][self.at]
        return self.trace.states[name][self.rows]


class Trace:
    """The state history of every series of one key over one chunk of ticks.

    `at` holds the index of the tick that triggered each row; a head row has -1, or 0 if the first
    tick seeded the series. `states` holds the state columns. `is_final` means no ticks follow.
    """

    def __init__(
        self,
        ticks: Arrays,
        entry: Arrays,
        at: list[int],
        head_rows: list[int],
        reversal_rows: list[int],
        is_final: bool,
    ):
        self.ticks = ticks
        self.entry = entry
        self.is_final = is_final
        self.tick_count = len(ticks["price"])
        self.lane_count = len(head_rows)
        self.at, self.heads, self.turns = (
            np.array(x, np.int64) for x in (at, head_rows, reversal_rows)
        )
        self.tails = np.append(self.heads, len(at))[1:] - 1
        self.lane = np.repeat(np.arange(len(head_rows)), self.tails - self.heads + 1)
        is_seed, is_turn = np.zeros((2, len(at)), bool)
        is_seed[self.heads] = self.at[self.heads] == 0
        is_turn[self.turns] = True
        self.states = {
            "scale": entry["scale"][self.lane],
            "is_seed": is_seed,
            "is_turn": is_turn,
        }

    def latest_row(self, mask: np.ndarray) -> np.ndarray:
        """Forward-fill the indices where `mask` is true within each lane, starting at its head."""
        rows = np.arange(len(mask)) * mask
        rows[self.heads] = self.heads
        return np.maximum.accumulate(rows)

    def record(
        self, name: str, values: np.ndarray, source_rows: np.ndarray | None = None
    ) -> None:
        """Add a state column with entry values in head rows, indexed by `source_rows` if given."""
        values[self.heads] = self.entry[name]
        self.states[name] = values if source_rows is None else values[source_rows]

    def count_by_lane(self, rows: np.ndarray) -> np.ndarray:
        """Count the given rows per lane."""
        return np.bincount(self.lane[rows], minlength=self.lane_count)

    def previous(self, name: str) -> np.ndarray:
        """Return `price` or `seq` lagged by one tick, with 0 for a key's first tick."""
        return np.concatenate([self.entry[name][:1], self.ticks[name][:-1]])

    @cached_property
    def exit_state(self) -> Arrays:
        """The state of every lane after the chunk."""
        last_states = self._after_last_tick(self.tails)
        return {name: last_states[name] for name in self.entry}

    def ticks_held(self, starts: np.ndarray, tick_count: int) -> np.ndarray:
        """Return each row's span length in ticks, given the span starts and total tick count."""
        ends = np.roll(starts, -1)
        ends[self.tails] = tick_count
        return ends - starts

    def after(self, at: np.ndarray) -> Selection:
        """Select each lane's state after each tick index in `at`, which must be ascending."""
        span_lengths = self.ticks_held(np.searchsorted(at, self.at), len(at))
        rows = np.repeat(np.arange(len(self.at)), span_lengths)
        return Selection(self, rows, np.tile(at, self.lane_count))

    def by_lane_and_tick(self, name: str) -> np.ndarray:
        """Return a state column's value after every tick, as a matrix with one row per lane."""
        span_lengths = self.ticks_held(np.maximum(self.at, 0), self.tick_count)
        return np.repeat(self.states[name], span_lengths).reshape(
            self.lane_count, self.tick_count
        )

    def caused(self, rows: np.ndarray) -> Selection:
        """Select the given rows, each paired with the tick that triggered it."""
        return Selection(self, rows, self.at[rows])

    def reversals(self) -> Selection:
        """Select the state immediately after each reversal."""
        return self.caused(self.turns)

    def reversals_and_newest_tick(self) -> Selection:
        """Select the reversals, plus a row with `is_turn` false for the latest tick by `ts`."""
        at = np.append(self.at[self.turns], self.ticks["ts"].argmax())
        return Selection(self, np.append(self.turns, self.heads[0]), at)

    def directional_changes(self) -> Selection:
        """Select each series' seed state and the state immediately after each reversal."""
        return self.caused(
            np.flatnonzero(self.states["is_seed"] | self.states["is_turn"])
        )

    def finished_trends(self) -> Selection:
        """Select the state immediately before each reversal, paired with the reversal's tick."""
        return Selection(self, self.turns - 1, self.at[self.turns])

    def period_ends(self) -> Selection:
        """Select the state after the last tick for each value of the tick column `period`."""
        _, reverse_indices = np.unique(self.ticks["period"][::-1], return_index=True)
        return self.after(np.sort(self.tick_count - 1 - reverse_indices))

    def final_states(self) -> Selection:
        """Select the state after the key's last tick, if that tick is in this chunk."""
        return self._after_last_tick(self.tails if self.is_final else self.tails[:0])

    def and_final_states(self, selection: Selection) -> Selection:
        """Append the final states to a selection, flagging them with `is_final`."""
        final = self.final_states()
        rows = np.append(selection.rows, final.rows)
        at = np.append(selection.at, final.at)
        return Selection(
            self, rows, at, {"is_final": np.arange(len(at)) >= len(selection.at)}
        )

    def _after_last_tick(self, rows: np.ndarray) -> Selection:
        return Selection(self, rows, np.full(len(rows), self.tick_count - 1))
