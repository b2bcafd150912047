"""Reusable DataFrame operators: joins, ranking, sequences, graphs, sampling."""
