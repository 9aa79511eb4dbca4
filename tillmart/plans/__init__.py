"""Runnable jobs. Each takes directory paths, orchestrates the library steps and records its results."""
