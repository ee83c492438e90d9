"""Distributed building blocks that tolerate heavy key skew."""
