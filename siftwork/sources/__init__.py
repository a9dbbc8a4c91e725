"""Sources of siftwork."""
