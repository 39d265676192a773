"""Column expressions: label parsing, hash buckets and tokenisers."""
