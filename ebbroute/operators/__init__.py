"""General DataFrame operators: spatial joins, graph algorithms and skew-resistant ordering."""
