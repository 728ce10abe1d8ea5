"""DataFrame utilities that keep work evenly distributed when keys are skewed."""
