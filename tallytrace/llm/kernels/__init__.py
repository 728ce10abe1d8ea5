"""The NumPy and Arrow steps of the corpus operators; each works on a block of bounded size inside a task."""
