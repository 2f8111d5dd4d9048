"""DataFrame-to-DataFrame operators: sequences, scaling, scoring, metrics, registry, splits."""
