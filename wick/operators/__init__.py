"""DataFrame-to-DataFrame operators over the candle data model."""
