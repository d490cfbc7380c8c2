"""DataFrame operators of the news jobs, one module per stage."""
