"""Distributed operators: dimension joins, global ordering, gap filling, series."""
