"""Reading landed files, table storage and the landing logs."""
