"""Read-only reports over a ``Star`` or normalized, typed trips (see ``operators.records.normalize_doubles``)."""
