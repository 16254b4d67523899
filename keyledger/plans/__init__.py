"""Batch flows that build the keyed target and apply drops to it."""
