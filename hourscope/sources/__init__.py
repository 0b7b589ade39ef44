"""sources of the hourscope library."""
