"""Job entry points. Each job takes input and output locations and is safe to rerun."""
