"""Load staged exports into the audited (ods) and conformed (model) warehouse layers."""
