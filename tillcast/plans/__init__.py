"""End-to-end jobs: each reads files or stored tables, composes operators and writes its results."""
