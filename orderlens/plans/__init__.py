"""Compositions of operators: the order fact, weekly tables, patterns, views and batch jobs."""
