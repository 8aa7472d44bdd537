"""Fitted models: delivery risk, review sentiment, categories, hubs and forecasts."""
