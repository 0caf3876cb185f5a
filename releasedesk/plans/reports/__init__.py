"""Compute each publisher's latest figures and format them as Portuguese report text."""
