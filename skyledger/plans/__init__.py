"""Multi-stage engines: ordered request replay, skew-safe numbering and scans, load validation."""
