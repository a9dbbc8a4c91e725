"""Sinks of siftwork."""
