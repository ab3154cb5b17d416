"""Sources and sinks: file scans, table writers and the paged API reader."""
