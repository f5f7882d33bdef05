"""Sources and sinks: landed tables, packed responses, CSV and JSON report files."""
