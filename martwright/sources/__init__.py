"""Sources and sinks: declared schemas, extract readers and the table store."""
