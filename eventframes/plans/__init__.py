"""End-to-end plans: ingest, quarantine, exactly-once readings, publish and
transcode.  Each is a function from DataFrames to a DataFrame, so batch and
streaming runs share the same code."""
