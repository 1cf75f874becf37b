"""Sources and sinks: declared schemas, table readers and report writers."""
