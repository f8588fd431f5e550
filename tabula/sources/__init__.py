"""Sources and sinks: declared schemas, table reads, and the table/model store."""
