"""Readers for parcel tables, the delivery feed and estimate workbooks."""
