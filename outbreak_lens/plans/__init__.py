"""The reports, one module per subject, and the jobs that publish them."""
