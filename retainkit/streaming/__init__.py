"""Structured Streaming versions of the invoice jobs.

* :mod:`retainkit.streaming.invoices` - append clean lines exactly once, and
  keep the customer RFM table current as lines arrive.
* :mod:`retainkit.streaming.landed_files` - ingest invoice export files (xlsx
  or CSV) as they land, each file once, recording unreadable ones.
"""
