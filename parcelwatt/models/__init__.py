"""Statistical models of households and their load. Each model is fitted on Spark and can be persisted."""
