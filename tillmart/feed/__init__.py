"""Cleaning, modelling, profiling and auditing of the flat invoice feed."""
