"""Study metadata: cohorts, fields, forms and folder naming conventions."""
