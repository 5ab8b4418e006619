"""Raw-table readers and stored-table writers."""
