"""Preparation of training data from large document collections."""
