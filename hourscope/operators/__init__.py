"""operators of the hourscope library."""
