"""Unoptimized, tick-by-tick reference implementations for testing the three trend detectors."""

from collections.abc import Iterator, Sequence


def tracker(
    prices: Sequence[float], scale: float, state: tuple | None = None
) -> Iterator[tuple]:
    """Yield (direction, previous extremum, extremum) after each price."""
    for price in prices:
        if state is None:
            state = 1, price * 0.99, price
        else:
            direction, prev_ext, ext = state
            move_from_prev_ext = 100 * (price - prev_ext) / prev_ext / scale
            move_from_ext = 100 * (price - ext) / ext / scale
            if move_from_prev_ext * move_from_ext < 0 and abs(move_from_ext) > 1:
                state = -direction, ext, price
            elif (price - ext) * direction >= 1e-8:
                state = direction, prev_ext, price
        yield state


def classic(prices: Sequence[float], scale: float) -> Iterator[tuple]:
    """Yield (direction, extremum) after each price."""
    direction, ext = -1, prices[0]
    for price in prices:
        if (price - ext) * direction > 0:
            ext = price
        elif 100 * abs(price - ext) / ext >= scale:
            direction, ext = -direction, price
        yield direction, ext


def magnitude(prices: Sequence[float], scale: float) -> Iterator[tuple]:
    """Yield (direction, previous extremum, extremum, maximum scaled move) after each price."""
    state = 1, prices[0] * (1.0 - scale / 100), prices[0], 1.0
    yield state
    for price in prices[1:]:
        direction, prev_ext, ext, max_os = state
        move_from_prev_ext = 100 * (price - prev_ext) / prev_ext / scale
        move_from_ext = 100 * (price - ext) / ext / scale
        if move_from_prev_ext * move_from_ext < 0 and abs(move_from_ext) > 1:
            state = -direction, ext, price, 1.0
        elif abs(move_from_prev_ext) > max_os:
            state = direction, prev_ext, price, abs(move_from_prev_ext)
        yield state
