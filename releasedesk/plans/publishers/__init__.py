"""Schedules, report content and hold conditions for each of the six publishers."""
