"""Jobs for a single collection run, which derive the data gauge series from four source tables."""
