"""DataFrame operators: layouts and decoding, file listings and validation, schema unification,
and the building blocks of the analytics jobs."""
