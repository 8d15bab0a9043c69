"""Data sources and sinks: table schemas, input directories, listing files, CV directories and result tables."""
