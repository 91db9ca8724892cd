"""Run multiple detectors over the same ticks in a single scan."""

from dataclasses import dataclass
from functools import partial

from tickscale.detection.detectors import Detector
from tickscale.detection.trace import Arrays, Trace

_SHARED_FIELDS = ("scale", "tick_no", "seq", "price")


def _member_field_name(member: str, name: str) -> str:
    return name if name in _SHARED_FIELDS else f"{member}_{name}"


@dataclass(frozen=True)
class CompositeTrace:
    """The traces of a `CompositeDetector`, keyed by member name."""

    members: dict[str, Trace]

    @property
    def exit_state(self) -> Arrays:
        """The merged state after the chunk, with non-shared fields prefixed by member name."""
        return {
            _member_field_name(member, name): values
            for member, trace in self.members.items()
            for name, values in trace.exit_state.items()
        }


class CompositeDetector:
    """Combines named detectors so that a scan can run them as a single detector."""

    def __init__(self, **members: Detector):
        self.members = members
        self.remember = []
        self.counters = []
        self.course_fields = set()
        self.state_fields, self.flipped_by = {}, {}
        for member, detector in members.items():
            qualify = partial(_member_field_name, member)
            self.remember += detector.remember
            self.counters += map(qualify, detector.counters)
            self.course_fields.update(map(qualify, detector.course_fields))
            self.state_fields |= {
                qualify(name): sql_type
                for name, sql_type in detector.state_fields.items()
            }
            self.flipped_by |= {
                qualify(name): qualify(counter)
                for name, counter in detector.flipped_by.items()
            }

    def advance(
        self, ticks: Arrays, state: Arrays, is_final: bool = False
    ) -> CompositeTrace:
        """Apply a chunk of ticks to every member detector."""
        traces = {}
        for member, detector in self.members.items():
            member_state = {
                name: state[_member_field_name(member, name)]
                for name in detector.state_fields
            }
            traces[member] = detector.advance(ticks, member_state, is_final)
        return CompositeTrace(traces)
