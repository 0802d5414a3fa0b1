"""Data sources and sinks: snapshots, CSV deliveries, stored tables and published outputs."""
