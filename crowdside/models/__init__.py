"""Statistical positioning models, trained on full tables with only their parameters collected."""
