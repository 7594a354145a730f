"""Report, integrity, booking, audit, access and layout operators."""
