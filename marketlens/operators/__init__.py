"""DataFrame-to-DataFrame operators: decoding, cleaning, joins, reports, text, models."""
