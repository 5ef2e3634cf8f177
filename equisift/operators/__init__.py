"""DataFrame-to-DataFrame operators of the screen, grouped by subject."""
