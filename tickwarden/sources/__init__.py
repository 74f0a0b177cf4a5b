"""Input readers, table storage and file exports."""
