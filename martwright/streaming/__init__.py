"""Structured Streaming jobs that keep warehouse tables current as extracts
arrive. Each job reads an extract feed (a folder that new Parquet files land
in) and commits every micro-batch to a versioned table store exactly once."""
