"""Statistical models on the star schema. Fitted models are saved and evaluated on held-out days."""
