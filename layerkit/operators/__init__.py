"""Lazy DataFrame operators: cleaning, aggregation, quality checks, paging,
history, order statistics and sketches, graph components, near-duplicate
matching and text classification. None creates or stops a session."""
