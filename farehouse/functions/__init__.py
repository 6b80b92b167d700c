"""Column expressions built entirely from Spark's built-in functions.

Operands are SQL strings: usually a column name, but any expression works. Results do not depend on the session time
zone.
"""
