"""Query patterns that keep exact computations distributed under heavy key skew."""
