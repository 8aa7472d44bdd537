"""In-depth reports on revenue, customers, sellers, deliveries, reviews and geography."""
