"""Table, CSV and registry sources and sinks."""
