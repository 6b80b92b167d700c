"""Skew-tolerant DataFrame operators. Each stays exact and distributed even when one key holds most of the rows."""
