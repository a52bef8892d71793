"""DataFrame operators of the stock report and its analyses."""
