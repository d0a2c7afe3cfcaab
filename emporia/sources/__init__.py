"""Sources and sinks: raw feeds, layered table storage, raw variant tables,
landing folders, CSV seeds, JDBC and the rate service's payloads."""
