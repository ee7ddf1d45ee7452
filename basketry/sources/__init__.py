"""Reading and writing stored tables: scans with declared schemas, key tables and sinks."""
