"""Booking data on Spark: ingest messy exports, conform them to a relational
model of clients, travelers, bookings, credits and invoices, enforce the
model's integrity rules over whole tables, and report on the result."""

__all__ = ["model"]
