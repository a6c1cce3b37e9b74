"""Sources and sinks: line tables, zip archives, parsed tables and report output."""
