"""Plans of siftwork."""
