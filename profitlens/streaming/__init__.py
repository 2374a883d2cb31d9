"""Structured Streaming jobs that keep bronze tables and daily marts current as
landed loads and storefront events arrive."""
