"""Sources and sinks: delivered log lines, log trees on disk, stored event cells, JDBC reports."""
