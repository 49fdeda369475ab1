"""Sources and sinks: declared schemas, table reads, conformed copies, published documents."""
