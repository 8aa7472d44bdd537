"""Jobs that load raw CSV records into typed tables and quarantine invalid records."""
