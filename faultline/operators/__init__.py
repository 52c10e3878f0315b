"""DataFrame-in, DataFrame-out operators over span events and the span table."""
