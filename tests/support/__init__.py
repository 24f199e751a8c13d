"""Shared test utilities: row builders, a pure-Python CDC merge model and comparison helpers."""
