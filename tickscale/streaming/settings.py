"""Streaming job configuration."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tickscale.scales import DEFAULT_SCALES, validate_scales
from tickscale.sources.topics import (
    EVENT_TOPIC,
    QUOTE_TOPIC,
    REJECT_TOPIC,
    STATE_TOPIC,
    Source,
)


@dataclass(frozen=True)
class StreamSettings:
    """Source, error handling and checkpoint settings for a streaming job.

    A job restarted with the same `application_id` and `checkpoint_dir` resumes from its
    checkpointed offsets and state. The folder defaults to the cluster's `spark.checkpoint.dir`.

    With `strict`, an invalid message fails the job. A message that arrives in a later micro-batch
    than its successors for the same key is *out of order* and cannot be applied. Jobs that
    quarantine invalid messages quarantine these too; others fail unless `skip_overtaken` is set.

    Each instrument's work is distributed across `key_splits` tasks. This value is part of the
    checkpointed state and cannot change. `spark_settings` apply only to the job's own queries.
    """

    source: Source
    application_id: str = "tickscale"
    scales: Sequence[float] = DEFAULT_SCALES
    commit_interval_ms: int = 250
    strict: bool = False
    skip_overtaken: bool = False
    key_splits: int = 8
    checkpoint_dir: str | None = None
    spark_settings: Mapping[str, str] = field(default_factory=dict)
    quote_topic: str = QUOTE_TOPIC
    state_topic: str = STATE_TOPIC
    event_topic: str = EVENT_TOPIC
    reject_topic: str = REJECT_TOPIC

    def __post_init__(self):
        validate_scales(self.scales)
        if self.key_splits < 1:
            raise ValueError("key_splits must be at least 1")
