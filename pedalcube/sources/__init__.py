"""Inputs and outputs: raw feed lines, staging CSV datasets, re-deliveries."""
