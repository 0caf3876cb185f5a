"""Structured Streaming jobs that update stored tables as files arrive in the landing zone."""
