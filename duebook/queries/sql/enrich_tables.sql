SELECT * FROM {enriched}
