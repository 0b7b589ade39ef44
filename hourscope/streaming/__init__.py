"""streaming of the hourscope library."""
