"""Readers and writers: landed tables, the symbol list, the candle store."""
