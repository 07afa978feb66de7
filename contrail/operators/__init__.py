"""DataFrame operators: joins, reports, checks, analytics, graphs, sketches and models."""
