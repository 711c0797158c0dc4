"""I/O for input tables, message topics, pipeline tables, exports and the SQL catalog."""
