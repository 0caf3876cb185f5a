"""Spark jobs that turn landed calendars, payloads and pages into published economic indicators."""
