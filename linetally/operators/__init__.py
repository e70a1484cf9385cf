"""DataFrame-to-DataFrame operators: tokenizing and counting words, parsing
and totalling traffic, parsing and joining orders and products, ordering and
positions, running byte offsets, estimates, and user-function extension
points."""
