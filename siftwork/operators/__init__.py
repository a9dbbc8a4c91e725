"""Operators of siftwork."""
