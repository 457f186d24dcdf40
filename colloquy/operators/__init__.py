"""DataFrame-to-DataFrame operators: merge, extraction, metrics, activity, threads, graphs, sketches."""
