"""Structured Streaming jobs."""

from temporada.streaming.lead_sessions import run_lead_sessions
from temporada.streaming.lead_stage_counts import lead_stage_counts, run_lead_stage_counts

__all__ = ["lead_stage_counts", "run_lead_sessions", "run_lead_stage_counts"]
