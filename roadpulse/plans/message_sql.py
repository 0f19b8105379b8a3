"""Equivalent SQL (DuckDB dialect) for the message jobs whose answer SQL can state
without a JSON decoder of the same leniency."""

MESSAGE_ROUNDTRIP_SQL = """
SELECT key, value FROM envelopes
"""

MESSAGE_SQL = {
    "message_roundtrip": MESSAGE_ROUNDTRIP_SQL,
}
