"""Data sources and sinks: databases, SQL queries over them, and text logs."""
