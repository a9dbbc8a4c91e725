"""Functions of siftwork."""
