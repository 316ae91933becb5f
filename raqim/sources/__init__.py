"""Reading tables and CSV folders; writing CSV outputs and two-part reports."""
