"""Reading raw tables and files, and writing the zones and sinks."""
