"""functions of the hourscope library."""
