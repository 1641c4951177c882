"""Sources and sinks: snapshot tables, CSV files, the message stream,
warehouse layers and the snapshot inbox."""
