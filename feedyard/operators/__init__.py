"""Reusable DataFrame operators: keyed reductions, ordering, sketches, graphs."""
