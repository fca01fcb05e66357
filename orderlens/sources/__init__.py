"""Readers and writers: raw input tables, the JSON product feed, landed tables and sinks."""

from orderlens.sources.tables import (
    INPUT_NAMES,
    RawInputs,
    conform,
    load_inputs,
    read_input,
    standardize,
)

__all__ = ["INPUT_NAMES", "RawInputs", "conform", "load_inputs", "read_input", "standardize"]
