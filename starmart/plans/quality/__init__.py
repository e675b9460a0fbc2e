"""Data quality: assertions, violation reports, source audits and quarantine."""
