"""Streaming jobs that keep sketches and arm statistics current as files land."""

from orrery.streaming.jobs import (
    StreamFolders,
    latest_arm_stats,
    latest_decisions,
    latest_sketch,
    run_arm_pull_stream,
    run_sketch_stream,
)

__all__ = [
    "StreamFolders",
    "latest_arm_stats",
    "latest_decisions",
    "latest_sketch",
    "run_arm_pull_stream",
    "run_sketch_stream",
]
