"""I/O for files, stored tables, the warehouse and shared scratch space."""
