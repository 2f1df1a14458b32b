"""Reusable DataFrame operators: keyed selection, upserts, dense grids,
time-window counting, sessions, graph iterations and sketches."""
