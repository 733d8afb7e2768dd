"""DataFrame-to-DataFrame operators: roll-ups, linkage, labels, features, tests, models."""
