"""Streaming jobs that incrementally process passenger updates and model scores.

Each job processes all available data and stops. When restarted with the same `output_dir`, it
resumes from its checkpoint. No job sets a watermark, because late data must never be dropped.
"""

from foldsafe.streaming.scores import stream_blend_scores, stream_drift_monitor
from foldsafe.streaming.updates import (
    stream_cohort_predictions,
    stream_latest_manifest,
    stream_ticket_registry,
)

__all__ = [
    "stream_blend_scores",
    "stream_cohort_predictions",
    "stream_drift_monitor",
    "stream_latest_manifest",
    "stream_ticket_registry",
]
