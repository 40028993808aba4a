"""DataFrame-to-DataFrame building blocks. None of them triggers an action."""
