"""Structured Streaming: append sinks, windowed and stateful operators, and
batch-by-batch merges into keyed tables."""
