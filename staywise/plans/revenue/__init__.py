"""Invoiced and recurring revenue."""
