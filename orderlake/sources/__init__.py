"""Inputs: fixed schemas, raw landing files and the shop tables."""
