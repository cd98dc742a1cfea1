"""End-to-end jobs that connect sources, operators and sinks."""
