"""Panel operators: windows, aggregates, joins and models as DataFrame functions."""
