"""Boosted-tree classifiers and feature preprocessing for predicting price movements."""
