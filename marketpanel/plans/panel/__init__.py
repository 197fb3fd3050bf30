"""The daily panel: price bars joined to profiles by ticker and to macro series by date."""
