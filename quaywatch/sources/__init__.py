"""I/O for input tables, CSV stages, stored result tables and shared temporary storage."""
