"""Readers with fixed schemas: the trade archive, the stored bar table and the trade topic."""
