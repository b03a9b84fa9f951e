"""Invoice processing: PDF text extraction, line item parsing, spend reports and validation."""
