"""Parse landed feed data into typed rows and quarantine invalid records."""
