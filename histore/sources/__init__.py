"""Source system readers and warehouse table writers."""
