"""Tables that are updated incrementally as rows arrive."""
