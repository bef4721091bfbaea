"""DataFrame operators: mappings, de-duplication, checks, profiles, keys."""
