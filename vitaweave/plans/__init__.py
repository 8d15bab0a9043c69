"""Plans connect operators to input tables and compute shared intermediate results only once."""
