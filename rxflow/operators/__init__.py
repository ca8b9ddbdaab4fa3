"""Operators over bronze and silver frames: dimension, ranking, graph and sketch helpers."""
