"""Interchangeable sentiment models. Every job takes its model as an argument."""
