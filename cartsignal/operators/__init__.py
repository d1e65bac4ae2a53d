"""DataFrame-to-DataFrame operators: features, sessions, labels, sequences, metrics, models."""
