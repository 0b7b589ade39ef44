"""plans of the hourscope library."""
