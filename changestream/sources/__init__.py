"""Table scans, landed logs and captures, and sinks."""
