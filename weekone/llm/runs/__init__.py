"""Detect and collapse runs of consecutively repeated word sequences in text."""

from weekone.llm.runs.detection import RunRules, collapse_runs, find_runs, strongest_run

__all__ = ["RunRules", "collapse_runs", "find_runs", "strongest_run"]
