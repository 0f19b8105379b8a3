"""Where data comes from and goes to: tables, CSV export, message bus, store."""
