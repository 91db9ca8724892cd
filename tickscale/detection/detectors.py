"""Trend detectors shared by batch and streaming jobs.

In every detector, a tick either leaves the trend unchanged or becomes its new extremum by
extending or reversing it. Finding those ticks is therefore the only sequential step; all state
columns are then derived from them with vectorized operations.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

import numpy as np

from tickscale.detection.trace import Arrays, Trace

# The tracker ignores extensions below MIN_EXTENSION (an absolute price difference), and
# initializes every series as an uptrend from SEED_RATIO times its first price.
MIN_EXTENSION = 1e-8
SEED_RATIO = 0.99

NUMPY_TYPES = {
    "double": np.float64,
    "bigint": np.int64,
    "int": np.int32,
    "boolean": np.bool_,
}

_BLOCK_TICKS = 32
_INTEGER_COLUMNS = ("seq", "ts", "tick_no")

# A block of consecutive prices: (min price, max price, start index, prices).
Block = tuple[float, float, int, list[float]]


def safe_move_threshold(scale: float) -> float:
    """Return a relative move too small to reverse a trend, allowing for floating-point error."""
    return scale / 100 - 1e-12


def _blocks(prices: np.ndarray) -> list[Block]:
    """Split prices into blocks with min/max stats for skipping. The first price is its own block."""
    starts = [0, *range(1, len(prices), _BLOCK_TICKS)]
    values = prices.tolist()
    block_prices = [
        values[start:end] for start, end in zip(starts, [*starts[1:], None])
    ]
    min_prices = np.minimum.reduceat(prices, starts)
    max_prices = np.maximum.reduceat(prices, starts)
    return list(zip(min_prices.tolist(), max_prices.tolist(), starts, block_prices))


class Detector(ABC):
    """Base class for trend detectors, which process all scales of one key together.

    A series' state holds its `direction` (0 before the first tick), the trend's extremum `ext`, the
    turning point `prev_ext` where the trend began, its number of `reversals`, and the `tick_no`,
    `seq` and `price` of its last tick. For each tick column `c` in `remember` it also has `ext_c`,
    `prev_ext_c` and `turn_c`: the value at those two extrema and at the trend's confirming tick.

    `walk_fields` lists the state fields passed to `_walk`, and `own_fields` declares any
    detector-specific fields. `counters` lists the cumulative fields, and `flipped_by` maps a sign
    field to the counter whose increments negate it.
    """

    walk_fields = ("scale", "direction", "prev_ext", "ext")
    own_fields: dict[str, str] = {}
    counters = ("reversals",)
    flipped_by = {"direction": "reversals"}

    def __init__(self, remember: Sequence[str] = ()):
        self.remember = tuple(remember)

    @property
    def state_fields(self) -> dict[str, str]:
        """Mapping of state column names to SQL types."""
        tracked_fields = {
            f"{prefix}_{column}": "bigint" if column in _INTEGER_COLUMNS else "double"
            for column in self.remember
            for prefix in ("prev_ext", "turn", "ext")
        }
        return {
            "scale": "double",
            "direction": "int",
            "prev_ext": "double",
            "ext": "double",
            "reversals": "bigint",
            "tick_no": "bigint",
            "seq": "bigint",
            "price": "double",
            **self.own_fields,
            **tracked_fields,
        }

    @property
    def course_fields(self) -> set[str]:
        """The fields that must match for two states to make the same future transitions.

        Excludes counters and sign fields that `_walk` never reads, as they only accumulate or flip.
        """
        excluded_fields = {*self.counters, *self.flipped_by} - {*self.walk_fields}
        return self.state_fields.keys() - excluded_fields

    def advance(self, ticks: Arrays, state: Arrays, is_final: bool = False) -> Trace:
        """Apply a non-empty chunk of ticks to the series in `state`."""
        needs_seed = state["direction"] == 0
        entry_state = (
            self._seeded(state, needs_seed, ticks) if needs_seed.any() else state
        )
        blocks = _blocks(ticks["price"])
        ext_indices = []
        start_rows = []
        reversal_rows = []
        for is_new, *series_state in zip(
            needs_seed.tolist(), *(entry_state[f].tolist() for f in self.walk_fields)
        ):
            start_rows.append(len(ext_indices))
            ext_indices.append(0 if is_new else -1)
            self._walk(
                blocks[1:] if is_new else blocks,
                ext_indices,
                reversal_rows,
                *series_state,
            )
        trace = Trace(
            ticks, entry_state, ext_indices, start_rows, reversal_rows, is_final
        )
        self._describe(trace)
        return trace

    def _seeded(self, state: Arrays, needs_seed: np.ndarray, ticks: Arrays) -> Arrays:
        seed = self._seed(ticks["price"][0], state["scale"])
        for column in self.remember:
            seed |= dict.fromkeys((f"turn_{column}", f"ext_{column}"), ticks[column][0])
        return state | {
            name: np.where(needs_seed, seed[name], state[name]) for name in seed
        }

    def _describe(self, trace: Trace) -> None:
        """Populate the state columns for every row of the trace."""
        states = trace.states
        entry_state = trace.entry
        series_index = trace.lane
        reversal_counts = np.cumsum(states["is_turn"])
        reversal_counts -= reversal_counts[trace.heads][series_index]
        direction = entry_state["direction"][series_index]
        states["direction"] = np.where(reversal_counts & 1, -direction, direction)
        states["reversals"] = entry_state["reversals"][series_index] + reversal_counts

        trend_start = trace.latest_row(states["is_turn"])
        for column, suffix in [
            ("price", ""),
            *((name, f"_{name}") for name in self.remember),
        ]:
            trace.record(f"ext{suffix}", trace.ticks[column][trace.at])
            trace.record(
                f"prev_ext{suffix}", np.roll(states[f"ext{suffix}"], 1), trend_start
            )
        for column in self.remember:
            trace.record(f"turn_{column}", trace.ticks[column][trace.at], trend_start)

    @abstractmethod
    def _seed(self, price: float, scales: np.ndarray) -> dict:
        """Return the initial state values for a series, given its first price."""

    @abstractmethod
    def _walk(
        self,
        blocks: list[Block],
        ext_indices: list[int],
        reversal_rows: list[int],
        *series_state: float,
    ) -> None:
        """Find the new extrema and reversals of one series.

        Appends each new extremum's tick index to `ext_indices`. For a reversal, also appends its
        position in `ext_indices` to `reversal_rows`.

        `series_state` holds the series' `walk_fields` values. Each detector maintains a range
        `low..high` of prices that cannot affect the trend, and runs its exact test only outside it.
        """


class Tracker(Detector):
    """The detector used for the published feeds.

    A trend reverses when the price retraces by more than the scale and lies strictly between the
    two extrema. A jump to or past the previous extremum is not a reversal: the trend stays stale
    until the price returns.
    """

    def _seed(self, price, scales):
        return {"direction": 1, "prev_ext": price * SEED_RATIO, "ext": price}

    def _walk(
        self, blocks, ext_indices, reversal_rows, scale, direction, prev_ext, ext
    ):
        low_factor = 1 - safe_move_threshold(scale)
        high_factor = 1 + safe_move_threshold(scale)
        low, high = (
            (ext * low_factor, ext) if direction > 0 else (ext, ext * high_factor)
        )
        for block_min, block_max, start, prices in blocks:
            if direction > 0:
                if block_max <= high and (block_min >= low or block_max <= prev_ext):
                    continue
            elif block_min >= low and (block_max <= high or block_min >= prev_ext):
                continue
            for index, price in enumerate(prices, start):
                if low <= price <= high:
                    continue
                is_between = prev_ext < price < ext or ext < price < prev_ext
                if is_between and abs(100.0 * (price - ext) / ext / scale) > 1.0:
                    reversal_rows.append(len(ext_indices))
                    direction, prev_ext = -direction, ext
                elif (price - ext) * direction < MIN_EXTENSION:
                    continue
                ext_indices.append(index)
                ext = price
                low, high = (
                    (price * low_factor, price)
                    if direction > 0
                    else (price, price * high_factor)
                )


class Classic(Detector):
    """The standard detector: a trend reverses when the price retraces by at least the scale.

    Every series starts in a downtrend, so its first reversal is upward.
    """

    walk_fields = ("scale", "direction", "ext")

    def _seed(self, price, scales):
        return {"direction": -1, "prev_ext": price, "ext": price}

    def _walk(self, blocks, ext_indices, reversal_rows, scale, direction, ext):
        low_factor = 1 - safe_move_threshold(scale)
        high_factor = 1 + safe_move_threshold(scale)
        is_rising = direction > 0
        # The extremum is `high` in an uptrend and `low` in a downtrend.
        low, high = (ext * low_factor, ext) if is_rising else (ext, ext * high_factor)
        for block_min, block_max, start, prices in blocks:
            if block_min >= low and block_max <= high:
                continue
            for index, price in enumerate(prices, start):
                if price > high:
                    if not is_rising:
                        if 100.0 * (price - low) / low < scale:
                            continue
                        is_rising = True
                        reversal_rows.append(len(ext_indices))
                    low, high = price * low_factor, price
                    ext_indices.append(index)
                elif price < low:
                    if is_rising:
                        if 100.0 * (high - price) / high < scale:
                            continue
                        is_rising = False
                        reversal_rows.append(len(ext_indices))
                    low, high = price, price * high_factor
                    ext_indices.append(index)


class MagnitudeTracker(Detector):
    """Detects reversals like `Tracker` and records each trend's largest scaled move, `max_os`.

    The extremum is the price farthest from the turning point on either side, so it can move
    against the trend. `max_os` resets to 1, so even a repeated price can increase it.
    """

    walk_fields = ("scale", "prev_ext", "ext", "max_os")
    own_fields = {"max_os": "double"}

    def _seed(self, price, scales):
        return {
            "direction": 1,
            "prev_ext": price * (1.0 - scales / 100),
            "ext": price,
            "max_os": 1,
        }

    def _walk(self, blocks, ext_indices, reversal_rows, scale, prev_ext, ext, max_os):
        low_factor = 1 - safe_move_threshold(scale)
        high_factor = 1 + safe_move_threshold(scale)
        low, high = empty_range = (1.0, 0.0)
        if max_os > 1:
            low, high = (
                (ext * low_factor, ext) if ext > prev_ext else (ext, ext * high_factor)
            )
        for block_min, block_max, start, prices in blocks:
            if block_min >= low and block_max <= high:
                continue
            for index, price in enumerate(prices, start):
                if low <= price <= high:
                    continue
                is_between = prev_ext < price < ext or ext < price < prev_ext
                if is_between and abs(100.0 * (price - ext) / ext / scale) > 1.0:
                    reversal_rows.append(len(ext_indices))
                    prev_ext, max_os = ext, 1.0
                    low, high = empty_range
                elif (
                    scaled_move := abs(100.0 * (price - prev_ext) / prev_ext / scale)
                ) > max_os:
                    max_os = scaled_move
                    low, high = (
                        (price * low_factor, price)
                        if price > prev_ext
                        else (price, price * high_factor)
                    )
                else:
                    continue
                ext_indices.append(index)
                ext = price

    def _describe(self, trace):
        super()._describe(trace)
        states = trace.states
        scaled_move = (
            100
            * (states["ext"] - states["prev_ext"])
            / states["prev_ext"]
            / states["scale"]
        )
        trace.record("max_os", np.where(states["is_turn"], 1.0, np.abs(scaled_move)))


class IntrinsicClock(Classic):
    """Extends `Classic` to emit an event at each reversal and each further move of one scale."""

    own_fields = {"event_price": "double", "event_no": "bigint"}
    counters = ("reversals", "event_no")

    def _describe(self, trace):
        super()._describe(trace)
        states = trace.states
        is_event = states["is_turn"].tolist()
        prices = states["ext"].tolist()
        directions = states["direction"].tolist()
        series_columns = (
            trace.heads,
            trace.tails,
            trace.entry["scale"],
            trace.entry["event_price"],
        )
        for start_row, end_row, scale, event_price in zip(
            *(column.tolist() for column in series_columns)
        ):
            for row in range(start_row + 1, end_row + 1):
                price = prices[row]
                if is_event[row] or (
                    event_price
                    and 100 * (price - event_price) * directions[row] / event_price
                    >= scale
                ):
                    is_event[row], event_price = True, price

        states["is_event"] = np.array(is_event, bool)
        event_counts = np.cumsum(states["is_event"])
        states["event_no"] = (
            event_counts
            + (trace.entry["event_no"] - event_counts[trace.heads])[trace.lane]
        )
        trace.record(
            "event_price", states["ext"].copy(), trace.latest_row(states["is_event"])
        )
