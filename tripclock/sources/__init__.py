"""Sources and sinks: landing CSV files and lines, typed trips, the result store."""
