"""Streaming of siftwork."""
