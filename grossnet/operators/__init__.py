"""Report operators: gross sales, net sales, rankings, forecasts, badges."""
