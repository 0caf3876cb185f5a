"""Readers that parse each publisher's raw landing data into typed rows."""
