"""Feed specifications, readers and the table catalog."""
