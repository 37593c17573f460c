"""Structured Streaming forms of the jobs: bounded replays, the feature-store writer with
checkpointed restarts, windowed aggregation with watermark and keyed de-duplication."""
