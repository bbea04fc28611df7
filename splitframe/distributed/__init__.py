"""Exact joins, windows, ranks and quantiles that keep tasks balanced under heavy key skew."""
