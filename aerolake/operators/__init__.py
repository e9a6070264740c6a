"""DataFrame transforms.  None does I/O, so batch and stream jobs share them."""
