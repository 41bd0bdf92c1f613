"""Reports on usage, audiences, subscribers and households."""
