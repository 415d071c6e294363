"""Structured Streaming jobs over the yearly sheets, with state in the state store and batch-tagged change logs."""
