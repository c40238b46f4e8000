"""DataFrame operators: hourly counts, stored-result lookups, landing-file checks."""
