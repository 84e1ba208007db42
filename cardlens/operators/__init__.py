"""DataFrame -> DataFrame operators: normalization, reports, lookups and checks."""
