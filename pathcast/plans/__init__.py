"""Load, model, upload and report plans, and the stored jobs built from them."""
