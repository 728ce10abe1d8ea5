"""Training, applying and evaluating fraud classifiers on highly imbalanced labels."""
