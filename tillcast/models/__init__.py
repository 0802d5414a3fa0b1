"""Demand models: distributed training and evaluation of two small neural networks, and a monthly forecast."""
