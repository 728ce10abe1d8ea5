"""DataFrame transformations: cleaning, graph building, detectors and features."""
