SELECT unnest(['comma', 'pipe']) AS export_format, * FROM {enriched}
