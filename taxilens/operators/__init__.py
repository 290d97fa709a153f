"""DataFrame-to-DataFrame operators: cleaning, reports, lookups, audits, sketches and models."""
