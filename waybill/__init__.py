"""Waybill: a validated data lake and delivery analytics for a parcel network, on Spark."""

__version__ = "0.1.0"
