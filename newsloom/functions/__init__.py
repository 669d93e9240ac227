"""Column functions: fingerprints, dates, keyword labels, text and markup."""
